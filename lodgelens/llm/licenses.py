"""Detect license notices with a positional inverted index of their rarest words, in pure Spark SQL.

The first pass computes the document frequency of each template word. Each template is then indexed by its
few words with the highest inverse document frequency (IDF), with their offsets. The second pass looks up each
text's words in that index; every posting votes for a start position of its template. Only positions on which the
postings agree are compared with the template. The index size depends only on the templates, and no text is shuffled.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.llm.documents import let, text_of, expand_struct, extract_words

# Matches runs of digits, lowercase letters and non-ASCII characters.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice pattern. Phrases in braces are mandatory; other words may be replaced, but not moved."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, bool]]:
        """Tokenize the template into ``(word, mandatory)`` pairs."""
        parts = re.split("[{}]", self.wording.translate(_LOWER_CASE))
        return [
            (word, i % 2 == 1)
            for i, part in enumerate(parts)
            for word in re.findall(LICENSE_WORD_PATTERN, part)
        ]


# The shortest phrases that identify three common licenses.
BASE_TEMPLATES = (
    LicenseTemplate("mit", "{under the MIT License}"),
    LicenseTemplate("apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
)

# Names, identifiers and opening sentences of widely used public licenses.
TEMPLATES = (
    *BASE_TEMPLATES,
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software",
    ),
    LicenseTemplate("apache-2", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate("gpl-2", "{GNU General Public License, version 2}"),
    LicenseTemplate(
        "gpl-2",
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2}",
    ),
    LicenseTemplate("gpl-3", "{GNU General Public License, version 3}"),
    LicenseTemplate(
        "gpl-3",
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3}",
    ),
    LicenseTemplate("lgpl", "{GNU Lesser General Public License}"),
    LicenseTemplate("agpl", "{GNU Affero General Public License}"),
    LicenseTemplate("mpl-2", "{Mozilla Public License}, v. {2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are permitted",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software {for any purpose} with or",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("cc0", "{CC0 1.0}"),
    LicenseTemplate("cc-by", "{CC BY 4.0}"),
    LicenseTemplate("cc-by", "{Creative Commons Attribution 4.0}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    n_rare_words: int = 3,
    min_score: float = 0.7,
) -> DataFrame:
    """Add ``n_words`` and ``notices``, an array of all template matches ordered by position.

    Each notice has a zero-based ``start`` word offset, a ``template`` index, a ``label`` and a ``score``: the
    IDF-weighted fraction of template words that match, which must be at least ``min_score``. Matching ignores
    ASCII case, punctuation and line breaks. A null or empty text has no notices; ``doc_id`` is not read.

    ``n_rare_words`` words are indexed per template. They are taken from its mandatory phrases, so the index
    finds every match that a brute-force scan would find.
    """
    tokenized_templates = [template.words() for template in templates]
    if not tokenized_templates or not all(
        any(mandatory for _, mandatory in tokens) for tokens in tokenized_templates
    ):
        raise ValueError(
            "give at least one template, each with a mandatory phrase in braces"
        )
    lowercase_text = F.translate(
        text_of(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = extract_words(lowercase_text, LICENSE_WORD_PATTERN)
    idf = _compute_idf(
        docs,
        words,
        sorted({word for tokens in tokenized_templates for word, _ in tokens}),
    )

    postings, template_specs = defaultdict(list), []
    for template_id, (template, tokens) in enumerate(
        zip(templates, tokenized_templates, strict=True)
    ):
        rarest = sorted(
            (-idf[word], offset, word)
            for offset, (word, mandatory) in enumerate(tokens)
            if mandatory
        )[:n_rare_words]
        for _, offset, word in rarest:
            postings[word].append({"template": template_id, "at": offset})
        terms = [
            {"word": word, "mandatory": mandatory, "idf": idf[word]}
            for word, mandatory in tokens
        ]
        template_specs.append(
            {"label": template.label, "votes": len(rarest), "terms": terms}
        )
    template_specs = _nested_literal(
        template_specs,
        "array<struct<label: string, votes: int, terms: array<struct<word: string, mandatory: boolean, idf: double>>>>",
    )

    def find_notices(words: Column) -> Column:
        scored = F.transform(
            _find_candidate_matches(words, postings, template_specs),
            lambda candidate: _score_match(words, candidate, template_specs),
        )
        notices = F.filter(scored, lambda notice: notice.score >= min_score)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), notices.alias("notices")
        )

    return expand_struct(docs, let(words, find_notices))


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word. An empty-string sentinel provides the total document count."""
    doc_terms = F.array_append(
        F.array_intersect(words, _nested_literal(vocabulary, "array<string>")), ""
    )
    doc_freqs = dict(
        docs.select(F.explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def _find_candidate_matches(
    words: Column, postings: Mapping[str, list], template_specs: Column
) -> Column:
    """Return the ``(start, template)`` pairs where all of the template's indexed words match."""
    index = _nested_literal(
        postings, "map<string, array<struct<template: int, at: int>>>"
    )

    def lookup_votes(word: Column, position: Column) -> Column:
        def to_vote(posting: Column) -> Column:
            return F.struct(
                (position - posting.at).alias("start"),
                posting.template.alias("template"),
            )

        return F.when(word.isin(*postings), F.transform(index[word], to_vote))

    def filter_by_vote_count(votes: Column) -> Column:
        return F.filter(
            votes,
            lambda vote, i: vote
            == F.get(votes, i + template_specs[vote.template].votes - 1),
        )

    return let(
        F.sort_array(F.flatten(F.array_compact(F.transform(words, lookup_votes)))),
        filter_by_vote_count,
    )


def _score_match(words: Column, candidate: Column, template_specs: Column) -> Column:
    """Score a candidate against its template. The score is null if any mandatory word does not match."""
    template = template_specs[candidate.template]

    def score_term(term: Column, offset: Column) -> Column:
        return F.when(
            F.get(words, candidate.start + offset) == term.word, term.idf
        ).when(~term.mandatory, 0.0)

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    score = sum_array(F.transform(template.terms, score_term)) / sum_array(
        template.terms.idf
    )
    return candidate.withField("label", template.label).withField("score", score)


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal from JSON, which Spark parses once during query planning."""
    return F.from_json(F.lit(json.dumps(value)), schema)
