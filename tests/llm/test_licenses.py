"""Tests for license scanning, checked against a brute-force comparison of blocks and templates."""

import math
import random
import re

import pytest

from tests.llm.corpus import generate_text, table, with_conflicting_columns
from tests.support import assert_matches_sql, collect_rows
from topicloom.llm.license_templates import Template
from topicloom.llm.licenses import scan_licenses
from topicloom.llm.queries import document_licenses
from topicloom.llm.queries_sql import BASE_LICENSE_MENTIONS

MIT_CONDITION = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD_CONDITIONS = """1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce
the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE AUTHOR "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND ISC DISCLAIMS ALL WARRANTIES WITH REGARD TO
THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL ISC
BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER
RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER
TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""


def reference_matches(text, templates, stride):
    words, matches = text.split(), []
    for template_index, template in enumerate(templates):
        template_words = template.text.split()
        if template.phrase:
            scores = {
                pos: 1
                for pos in range(len(words))
                if words[pos : pos + len(template_words)] == template_words
            }
        else:
            word_set, starts = set(template_words), range(0, len(words), stride)
            overlaps = {
                pos: len(word_set & set(words[pos : pos + 2 * stride]))
                for pos in starts
            }
            min_overlap = math.ceil(template.containment * len(word_set))
            scores = {
                pos: count / len(word_set)
                for pos, count in overlaps.items()
                if count >= min_overlap
            }
        if scores:
            best_score = max(scores.values())
            matches.append(
                (
                    template_index,
                    template.label,
                    best_score,
                    len(scores),
                    min(scores),
                    max(scores),
                )
            )
    return matches


def test_candidate_filters_have_no_false_negatives(spark):
    rng = random.Random(3)

    def random_text(count):
        return " ".join(f"w{int(rng.paretovariate(0.6)) % 40}" for _ in range(count))

    templates = [
        Template(str(threshold), random_text(8), False, threshold)
        for threshold in [0.5, 0.75, 1] * 4
    ]
    templates += [Template("short", "w1 w1", True), Template("long", "w2 w1 w3", True)]
    texts = [random_text(rng.randrange(90)) for _ in range(200)]
    result_df = scan_licenses(table(spark, enumerate(texts)), templates, stride=8)
    for doc_id, matches in collect_rows(result_df.select("doc_id", "matches")):
        assert [tuple(match.values()) for match in matches] == reference_matches(
            texts[doc_id], templates, 8
        )


def test_handles_reworded_notices_license_names_and_edge_cases(spark):
    long_text = f"{generate_text(1, 60_030)} GNU general\npublic-LICENSE {generate_text(2, 40_000)}"
    reworded = (
        "Permission is hereby\ngranted, free of any charge, to a person getting a copy of this\n"
        "software and associated documentation files."
    )
    rows = [
        (1, long_text),
        (2, reworded),
        (3, "license mit; MIT Licenseé"),
        (4, None),
        (5, ""),
    ]
    rows += [(None, "CC BY-SA")] * 2
    result_df = scan_licenses(with_conflicting_columns(table(spark, rows)))
    sorted_rows = sorted(
        collect_rows(result_df.fillna({"doc_id": 9})), key=lambda row: row[0]
    )
    assert [row[1:4] for row in sorted_rows] == [
        (100_034, ["gpl"], 1.0),
        (len(re.findall(r"\w+", reworded)), ["mit"], 18 / 19),
        (4, [], 0.0),
        (0, [], 0.0),
        (0, [], 0.0),
        *[(3, ["cc-by", "cc-by-sa"], 1.0)] * 2,
    ]
    assert [(match["places"], match["first_word"]) for match in sorted_rows[0][4]] == [
        (1, 60_030)
    ]


def test_partial_notices_match_only_their_own_license(spark):
    dedication = (
        "This is free and unencumbered software released into the public domain."
    )
    notices = [
        ("mit", MIT_CONDITION),
        ("mit", MIT_DISCLAIMER),
        ("mit", f"{MIT_CONDITION} {MIT_DISCLAIMER}"),
        ("bsd", BSD_CONDITIONS),
        ("bsd", BSD_DISCLAIMER),
        ("bsd", f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"),
        ("isc", ISC_DISCLAIMER),
        ("unlicense", f"{dedication} {MIT_DISCLAIMER}"),
        ("mit unlicense", f"{dedication} {MIT_CONDITION} {MIT_DISCLAIMER}"),
    ]
    cases = [
        (labels, f"{generate_text(offset, offset)} {text}")
        for labels, text in notices
        for offset in range(32)
    ]
    result_df = scan_licenses(table(spark, enumerate(text for _, text in cases)))
    expected = [
        (doc_id, labels.split(), 1.0) for doc_id, (labels, _) in enumerate(cases)
    ]
    assert (
        sorted(collect_rows(result_df.select("doc_id", "labels", "score"))) == expected
    )


def test_handles_empty_input_and_rejects_oversized_template(spark):
    assert scan_licenses(table(spark, [])).count() == 0
    with pytest.raises(ValueError, match="1 to 4 words"):
        scan_licenses(table(spark, []), [Template("x", "a b c d e")], stride=4)


def test_base_license_mentions_match_reference_sql(spark, data_dir):
    result_df = document_licenses(spark, data_dir).drop("labels", "score")
    assert_matches_sql(result_df, data_dir, BASE_LICENSE_MENTIONS)
