"""A small synthetic model and archive covering the edge cases that serving must handle."""

from tests.support import at

TABLES = {
    "model_terms": [
        (1, "cat", 0),
        (1, "dog", 1),
        (2, "dog", 0),
        (2, "hound", 0),
        (2, "cat", 1),
        (2, "cat dog", 2),
        (2, "uncounted", 3),
        (2, "centreless", 4),
        (2, "everywhere", 5),
        (3, "unfinished", 0),
    ],
    # The last count exceeds the assumed corpus size by so much that the weight is negative.
    "model_freqs": [
        (1, 0, 5),
        (1, 1, 9),
        (2, 0, 0),
        (2, 1, 70),
        (2, 2, 4),
        (2, 4, 2),
        (2, 5, 10**8),
    ],
    # In generation 2, centroid 3 is all zeros, 7 and 8 are identical, and term 99 is out of vocabulary.
    "model_centroids": [
        (1, 1, 0, 0.5),
        (1, 2, 1, 0.5),
        (2, 3, 0, 0.0),
        (2, 5, 1, 0.4),
        (2, 5, 5, 0.0001),
        (2, 5, 99, 0.3),
        (2, 7, 0, 0.2),
        (2, 8, 0, 0.2),
        (2, 9, 2, 0.1),
    ],
    "model_loads": [
        (1, at(1), 10, 1, None),
        (2, at(5), 10, 2, "7,9"),
        (3, at(6), 10, 2, " 8, 8,,404,"),
        (4, at(7), 10, 2, "5;7"),
        (5, at(7), 11, 2, "8,3"),
        (6, at(8), 12, 3, "1"),
        (7, at(8), 12, 2, ","),
    ],
    "posts": [
        (1, 100, at(0), at(0), "dog, hound!"),
        (1, 100, at(0), at(0), "dog, hound!"),
        (2, None, at(0), at(0), "dog"),
        (2, 100, at(0), at(30), "cat dog"),
        (3, None, at(1), at(1), "Cat uncounted"),
        (4, 200, None, at(1), "centreless"),
        (5, 200, at(1), at(1), None),
        (6, None, at(1), at(1), "everywhere"),
        (7, 200, at(1), at(1), "?!"),
    ],
    "title_memo": [("Cat", "Cat cat"), ("Dog", "Dog dog"), ("Void", "Void centreless")],
    "service_requests": [
        (request_id, at(hours), "POST", endpoint, None, payload)
        for request_id, (hours, endpoint, payload) in enumerate(
            [
                (0, "/cluster_tweet", '{"id": 1, "tweet": "dog"}'),
                (1, "/cluster_tweet", '{"id": 1, "tweet": "dog"}'),
                (9, "/cluster_tweet", '{"id": 1, "tweet": "dog"}'),
                (9, "/cluster_tweet", '{"id": 2, "tweet": "unheard"}'),
                (9, "/cluster_tweet", '{"id": "3", "tweet": "dog"}'),
                (0, "/cluster_tweet", None),
                *(
                    (9, "/query", query)
                    for query in ("+05", "3", "4", " 5", "5\n", "2147483648")
                ),
            ]
        )
    ],
}
