"""Naive reference implementations of text processing, used to compute expected test results.

They scan character by character, so they share no regular expressions with the library.
"""

import math
import string
from collections import Counter
from html.entities import name2codepoint
from itertools import pairwise

# Tags for each cleaning rule, duplicated on purpose so that tests catch errors in the library's lists.
SELF_CLOSING_TAGS = "br hr nobr ref references".split()
FORMATTING_TAGS = (
    "a b big blockquote center cite div em font h1 h2 h3 h4 hiero i kbd nowiki p plaintext "
    "s small span strike strong sub sup tt u var"
).split()
DISCARDED_ELEMENTS = (
    "gallery timeline noinclude pre table tr td th caption form input select option textarea "
    "ul li ol dl dt dd menu dir ref references img imagemap source"
).split()

WORD_CHARS = string.ascii_letters + string.digits + "_"
WHITESPACE_CHARS = string.whitespace
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def replace_at_markers(text, marker, replacer):
    """Call ``replacer(text, pos)`` after each ``marker`` and apply any ``(replacement, end)`` result."""
    parts, cursor, start = [], 0, text.find(marker)
    while start >= 0:
        match = replacer(text, start + len(marker))
        if match:
            parts += [text[cursor:start], match[0]]
            cursor = match[1]
        start = text.find(marker, cursor if match else start + 1)
    return "".join(parts) + text[cursor:]


def skip_chars(text, pos, chars):
    while pos < len(text) and text[pos] in chars:
        pos += 1
    return pos


def between(text, opener, closer, template="", forbidden=""):
    """Replace each span from an opener to the next closer with its content formatted by ``template``."""

    def replace_span(text, pos):
        end = text.find(closer, pos)
        if end >= 0 and not set(forbidden) & set(text[pos:end]):
            return template.format(text[pos:end]), end + len(closer)

    return replace_at_markers(text, opener, replace_span)


def drop_nested(text):
    for opener, closer in (("{{", "}}"), ("{|", "|}")):
        keep_mask, opener_stack, pos = [True] * len(text), [], 0
        while pos < len(text):
            token = text[pos : pos + 2]
            if token == opener:
                opener_stack.append(pos)
            elif token == closer and opener_stack:
                start = opener_stack.pop()
                keep_mask[start : pos + 2] = [False] * (pos + 2 - start)
            pos += 2 if token in (opener, closer) else 1
        text = "".join(char for char, keep in zip(text, keep_mask) if keep)
    return "\n".join("" if line.startswith(" ") else line for line in text.split("\n"))


def expand_links(text, keep_links=False):
    def expand_internal(text, pos):
        close_pos = text.find("]]", pos)
        if close_pos < 0 or "[" in text[pos:close_pos]:
            return None
        end = skip_chars(text, close_pos + 2, WORD_CHARS)
        target, _, label = text[pos:close_pos].partition("|")
        if ":" in target and target[0] != ":":
            return "", end
        anchor_text = (label or target) + text[close_pos + 2 : end]
        return (
            f'<a href="{target}">{anchor_text}</a>' if keep_links else anchor_text
        ), end

    def expand_external(text, pos):
        space_pos = text.find(" ", pos)
        close_pos = text.find("]", space_pos)
        if (
            skip_chars(text, pos, WORD_CHARS) > pos
            and 0 <= space_pos < close_pos
            and "\n" not in text[pos:close_pos]
        ):
            return text[space_pos + 1 : close_pos], close_pos + 1

    def drop_footnote(text, pos):
        word_end = skip_chars(text, pos, WORD_CHARS)
        suffix = text[word_end : skip_chars(text, word_end, "&]")].rstrip("&")
        if word_end > pos and suffix:
            return "", word_end + len(suffix)

    text = between(
        replace_at_markers(text, "[[", expand_internal), "[[", "]]", forbidden="\n"
    )
    return replace_at_markers(
        replace_at_markers(text, "[", expand_external), "[", drop_footnote
    )


def strip_emphasis(text):
    quote_template = "&quot;{}&quot;"
    text = between(text, "'" * 5, "'" * 5, "{}", "'")
    text = between(text, "'" * 3, "'" * 3, "{}", "\n")
    text = between(text, "''\"", "\"''", quote_template, "\n")
    text = between(text, "''", "''", quote_template, "'")
    text = between(text, '""', '""', "{}", "\n")
    # Replace any remaining unmatched emphasis markers.
    for old, new in (("'''", ""), ("''", "&quot;")):
        text = text.replace(old, new)
    return text


def decode_entities(text, passes=2):
    def decode_entity(text, pos):
        end = skip_chars(text, pos, WORD_CHARS + "#")
        name, codepoint = text[pos:end], -1
        if (
            name.startswith("#x")
            and name[2:]
            and set(name[2:]) <= set(string.hexdigits)
        ):
            codepoint = int(name[2:], 16)
        elif name.startswith("#") and name[1:].isdigit():
            codepoint = int(name[1:])
        codepoint = name2codepoint.get(name, codepoint)
        if (
            text[end : end + 1] == ";"
            and 0 <= codepoint <= 0x10FFFF
            and not 0xD800 <= codepoint <= 0xDFFF
        ):
            return chr(codepoint), end + 1

    for _ in range(passes):
        text = replace_at_markers(text, "&", decode_entity)
    return text


def find_tag_end(text, pos, tag_names):
    """Return the end offset of the tag whose name starts at ``pos``, if it is in ``tag_names``."""
    if text[pos : skip_chars(text, pos, WORD_CHARS)].lower() in tag_names:
        return text.find(">", pos) + 1


def strip_tags(text, keep_links=False):
    tag_names = set(FORMATTING_TAGS) - ({"a"} if keep_links else set())

    def drop_self_closing(text, pos):
        end = find_tag_end(text, pos, SELF_CLOSING_TAGS)
        if end and text[pos : end - 1].rstrip(WHITESPACE_CHARS).endswith("/"):
            return "", end

    def drop_formatting(text, pos):
        end = find_tag_end(text, pos + text.startswith("/", pos), tag_names)
        return end and ("", end)

    return replace_at_markers(
        replace_at_markers(between(text, "<!--", "-->"), "<", drop_self_closing),
        "<",
        drop_formatting,
    )


def discard_elements(text):
    for tag_name in DISCARDED_ELEMENTS:
        lowercased, closing_tag = (
            text.translate(ASCII_LOWERCASE_TABLE),
            f"</{tag_name}>",
        )

        def drop_element(text, pos):
            end = find_tag_end(text, pos, [tag_name])
            if end and lowercased.find(closing_tag, end) >= 0:
                return "", lowercased.find(closing_tag, end) + len(closing_tag)

        text = replace_at_markers(text, "<", drop_element)
    return text


def number_placeholders(text):
    def match_tokens(text, pos, *tokens):
        for token in tokens:
            pos = skip_chars(text, pos, WHITESPACE_CHARS)
            if text[pos : pos + len(token)].translate(ASCII_LOWERCASE_TABLE) != token:
                return None
            pos += len(token)
        return pos

    for tag_name, prefix in (("math", "formula"), ("code", "codice")):
        elements = []

        def replace_element(text, pos):
            name_end = match_tokens(text, pos, tag_name)
            close_pos = text.find(">", pos)
            attributes = text[name_end:close_pos]
            if (
                not name_end
                or close_pos < 0
                or "/" in attributes
                or attributes[:1] not in WHITESPACE_CHARS
            ):
                return None
            for i in range(close_pos, len(text)):
                if text[i] == "<" and (
                    end := match_tokens(text, i + 1, "/", tag_name, ">")
                ):
                    elements.append(text[pos:end])
                    return f"{prefix}_{elements.index(text[pos:end]) + 1}", end

        text = replace_at_markers(text, "<", replace_element)
    return text


def tidy(text):
    def drop_non_word_lines(text, pos):
        end = text.find("\n", pos + 1)
        if end >= 0 and not set(WORD_CHARS) & set(text[pos:end]):
            return "\n", end + 1

    for old, new in (("<<", "«"), (">>", "»"), ("\t", " ")):
        text = text.replace(old, new)
    text = replace_at_markers(
        text, "  ", lambda text, pos: (" ", skip_chars(text, pos, " "))
    )
    text = replace_at_markers(
        text, "....", lambda text, pos: ("...", skip_chars(text, pos, "."))
    )
    for char in ",:.)]»":
        text = text.replace(" " + char, char)
    for char in "[(«":
        text = text.replace(char + " ", char)
    text = replace_at_markers(text, "\n", drop_non_word_lines)
    # Collapse doubled punctuation.
    for old, new in ((",,", ","), (",.", ".")):
        text = text.replace(old, new)
    return text


def clean_html(text, passes=2, keep_links=False):
    text = strip_tags(decode_entities(text, passes), keep_links)
    return tidy(number_placeholders(discard_elements(text)))


def clean_wikitext(text, passes=2, keep_links=False):
    text = strip_emphasis(expand_links(drop_nested(text), keep_links))
    return clean_html(text, passes, keep_links)


def parse_heading(line):
    """Return a heading's ``(level, title)``, using the longest leading run of ``=`` that recurs."""
    for level in range(skip_chars(line, 0, "="), 1, -1):
        end = line.find("=" * level, level)
        if end >= 0:
            return level, line[level:end].strip(WHITESPACE_CHARS)


def compact_lines(text, as_html=False):
    def to_sentence(title):
        return title if title[-1:] in "!?" else title + "."

    output_lines, pending_headings = [], []
    for line in filter(None, text.split("\n")):
        edge_chars = line[0] + line[-1]
        if heading := parse_heading(line):
            pending_headings = [
                parent for parent in pending_headings if parent[0] < heading[0]
            ] + [heading]
            output_lines += [("markup", "<h{0}>{1}</h{0}>".format(*heading))] * as_html
        elif line.startswith("++"):
            output_lines += [("title", to_sentence(line[2:-2]))] * (len(line) > 4)
        elif line.startswith(tuple("*#:;")) or line.endswith(":"):
            output_lines += [("item", f"<li>{line[1:]}</li>")] * as_html
        elif not (
            edge_chars[0] in "{|"
            or edge_chars[1] == "}"
            or edge_chars == "()"
            or set(line) <= set(".-")
        ):
            output_lines += [
                ("heading", to_sentence(title)) for _, title in pending_headings
            ] + [("body", line)]
            pending_headings = []
    return output_lines


class KeywordExtractor:
    """Extract keywords and phrases using a lexicon of ``(word, pos_tag, is_stop)`` rows."""

    def __init__(self, lexicon):
        self.tags = {word: tag or "" for word, tag, _ in lexicon}
        self.stop_words = {word for word, _, is_stop in lexicon if is_stop}

    def sequence(self, text):
        text = "".join(char for char in text if char in string.ascii_letters + " ")
        for word_len in (2, 1):
            text = replace_at_markers(
                text,
                " ",
                lambda text, pos: text.startswith(" ", pos + word_len)
                and (" ", pos + word_len + 1),
            )
        words = [word.lower() for word in text.split() if word not in self.stop_words]
        return [
            word.removesuffix("s") if self.tags.get(word) == "NNS" else word
            for word in words
            if not self.tags.get(word, "").endswith(("DT", "CC"))
        ]

    def top(self, text):
        counts = Counter(self.sequence(text))
        return sorted(counts.items(), key=lambda item: item[::-1], reverse=True)[:10]

    def phrases(self, text):
        words = self.sequence(text)
        counts = Counter(words)
        scored_bigrams = [
            (
                f"{first} {second}",
                n,
                round(math.log2(n * len(words) / (counts[first] * counts[second])), 9),
            )
            for (first, second), n in Counter(pairwise(words)).items()
            if n >= 3
        ]
        return sorted(scored_bigrams, key=lambda phrase: (-phrase[2], phrase[0]))[:10]

    def phrases_then_top(self, text):
        phrases = self.phrases(text)
        phrase_words = {word for phrase, _, _ in phrases for word in phrase.split()}
        return (
            phrases
            + [entry for entry in self.top(text) if entry[0] not in phrase_words]
        )[:10]
