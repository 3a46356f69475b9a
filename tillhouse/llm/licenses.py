"""License detection: a single Aho-Corasick pass finds all notice phrases and SPDX identifier tags in a text.

Phrases are matched word by word, ignoring case and any punctuation or line breaks between words.
A word is a run of ASCII letters, digits and non-ASCII characters.
"""

import re
from collections.abc import Mapping
from functools import partial
from itertools import pairwise, product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import with_text_metrics
from tillhouse.llm.license_terms import (
    LICENSE_FAMILIES,
    LICENSE_CATEGORIES,
    UNKNOWN,
    evaluate_expression,
)

# Components of a Creative Commons license name: prefix, version and the spellings of each condition.
_CC_NAMES = ("cc by", "creative commons attribution")
_CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")
_CC_CONDITIONS = {
    "cc-by-nc": ("nc", "non commercial", "noncommercial"),
    "cc-by-nd": (
        "nd",
        "no derivative",
        "no derivatives",
        "no derivs",
        "noderivatives",
        "noderivs",
    ),
    "cc-by-sa": ("sa", "share alike", "sharealike"),
}


def _creative_commons_notices() -> dict[str, str]:
    """Map CC phrases to families. Plain `cc-by` needs a closing suffix, so an unknown condition is never permissive."""
    attribution_only = {
        f"{name} {suffix}": "cc-by"
        for name, suffix in product(_CC_NAMES, (*_CC_VERSIONS, "licence", "license"))
    }
    prefixes = [
        *_CC_NAMES,
        *map(
            " ".join, product(_CC_NAMES, (*_CC_VERSIONS, *_CC_CONDITIONS["cc-by-sa"]))
        ),
    ]
    conditional = {
        f"{prefix} {spelling}": family
        for family, spellings in _CC_CONDITIONS.items()
        for prefix, spelling in product(prefixes, spellings)
    }
    return {"creative commons attribution": "cc", **attribution_only, **conditional}


# License notice phrases, mapped to their license family.
BASE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = {
    **BASE_NOTICES,
    **_creative_commons_notices(),
    "affero general public license": "agpl",
    "all rights reserved": "proprietary",
    "apache licence": "apache",
    "bsd license": "bsd",
    "cc0": "cc0",
    "eclipse public license": "epl",
    "free documentation license": "gfdl",
    "general public licence": "gpl",
    "isc license": "isc",
    "lesser general public license": "lgpl",
    "mit licence": "mit",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "unlicense",
}

_SPDX_TAG = "spdx license identifier"
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_TAG_VALUE_PATTERN = re.compile(
    rb"[A-Za-z]+[\"']?[ \t]*[:=]?[ \t]*[\"']?([A-Za-z0-9.:+() \t-]*)"
)
_SCAN_SCHEMA = (
    "n_words bigint, notices array<struct<phrase string, label string, word bigint, is_part boolean>>, "
    "tags array<struct<expression string, word bigint, labels array<string>, freedom int>>"
)


def with_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Add columns describing the licenses detected in each text.

    `notices` lists every phrase match, with its zero-based starting `word` and `is_part` set if it is
    nested in a longer match. `tags` lists the SPDX tags; a malformed expression has no labels and an
    unknown category. `labels` holds the sorted, distinct families from both, and `terms` the most
    restrictive category, or null if nothing was found. `score` is the detection confidence: 1 with a
    valid tag, otherwise 0, 0.5, 0.75 and so on with each notice. "All rights reserved" appears in many
    open-source license headers, so it counts only when no other license is detected.

    A null or empty text has `n_words` 0 and no matches; long texts are scanned in full. Rows are
    processed independently, so ids and duplicates have no effect, and empty input gives empty output.
    Other columns are preserved unless they share a name with an added column.
    """
    scanned = with_text_metrics(docs, partial(_scan_texts, dict(notices)), _SCAN_SCHEMA)
    notice_labels = F.filter("notices", lambda notice: ~notice["is_part"])["label"]
    tag_labels = F.flatten("tags.labels")
    non_proprietary = F.array_remove(notice_labels, "proprietary")
    effective_labels = F.when(
        F.size(non_proprietary) + F.size(tag_labels) > 0, non_proprietary
    ).otherwise(notice_labels)
    category_by_family = F.create_map(
        *(F.lit(value) for entry in LICENSE_FAMILIES.items() for value in entry)
    )
    categories = F.transform(
        effective_labels,
        lambda label: F.coalesce(category_by_family[label], F.lit(UNKNOWN)),
    )
    return scanned.withColumns(
        {
            "labels": F.array_sort(F.array_union(effective_labels, tag_labels)),
            "terms": F.get(
                F.lit(list(LICENSE_CATEGORIES)),
                F.array_min(F.concat(categories, "tags.freedom")),
            ),
            "score": F.when(F.size(tag_labels) > 0, 1.0).otherwise(
                1 - F.pow(0.5, F.size(effective_labels))
            ),
        }
    )


def filter_notices(phrases: Mapping[str, str]) -> Column:
    """Filter a scanned document's `notices` to those matching one of `phrases`."""
    return F.filter("notices", lambda notice: notice["phrase"].isin(*phrases))


def _normalize_whitespace(normalized: bytes) -> tuple[str, int]:
    """Return the text with its words separated and surrounded by single spaces, and its word count."""
    words = normalized.split()
    return b" ".join([b"", *words, b""]).decode("latin-1"), len(words)


def _scan_texts(notices: Mapping[str, str], texts: pa.Array) -> dict:
    automaton = ahocorasick.Automaton()
    for phrase in [*notices, _SPDX_TAG]:
        pattern, n_words = _normalize_whitespace(
            phrase.encode().translate(_NORMALIZATION_TABLE)
        )
        automaton.add_word(pattern, (phrase, n_words))
    automaton.make_automaton()
    rows = [
        _scan_text(automaton, notices, text)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    return dict(zip(("n_words", "notices", "tags"), zip(*rows)))


def _scan_text(
    automaton: ahocorasick.Automaton, notices: Mapping[str, str], text: bytes
) -> tuple[int, list, list]:
    normalized = text.translate(_NORMALIZATION_TABLE)
    search_text, n_words = _normalize_whitespace(normalized)
    spans, prev_end, word_offset = [], 0, 0
    for end, (phrase, length) in automaton.iter(search_text):
        word_offset += search_text.count(" ", prev_end, end)
        prev_end = end
        spans.append((word_offset - length, word_offset, phrase))

    notice_matches = []
    tag_positions = []
    max_end_word = 0
    for start_word, end_word, phrase in sorted(
        spans, key=lambda span: (span[0], -span[1])
    ):
        if phrase == _SPDX_TAG:
            tag_positions.append(start_word)
        else:
            notice_matches.append(
                (phrase, notices[phrase], start_word, end_word <= max_end_word)
            )
            max_end_word = max(max_end_word, end_word)
    return (
        n_words,
        notice_matches,
        _parse_spdx_tags(text, normalized, tag_positions) if tag_positions else [],
    )


def _parse_spdx_tags(
    text: bytes, normalized: bytes, tag_positions: list[int]
) -> list[tuple]:
    """Extract the expression after each SPDX tag from the original text and evaluate it."""
    is_space = np.frombuffer(b" " + normalized, np.uint8) == ord(" ")
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    tags = []
    for position, next_position in pairwise([*tag_positions, -1]):
        match = _TAG_VALUE_PATTERN.match(
            text,
            word_starts[position + _SPDX_TAG.count(" ")],
            word_starts[next_position],
        )
        expression = match[1].decode().strip(" \t.-")
        try:
            grant = evaluate_expression(expression)
        except ValueError:
            tags.append((expression, position, [], UNKNOWN))
        else:
            tags.append((expression, position, sorted(grant.families), grant.freedom))
    return tags
