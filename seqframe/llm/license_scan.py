"""Find license notices in documents with an exact set-similarity join.

Documents are cut into overlapping blocks of words. A block and a template are joined if the
block holds at least a given share of the template's distinct words. The words are ordered by
how many documents of the corpus hold them, rarest first; then a pair can only reach the share
if the block holds one of the first few words of the template (its prefix), has enough words
(length) and enough of them after the shared one (position). Only such pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqframe.functions.shipping import ship_with_tasks
from seqframe.llm.batches import small_batches, with_text_columns, without
from seqframe.llm.words import ALPHANUMERIC, Vocabulary, Words, cut_words

ship_with_tasks(__name__)


class Template(NamedTuple):
    """A text to look for. ``phrase``: its words must stand consecutively."""

    label: str
    text: str
    share: float = 0.8
    phrase: bool = False


#: Short phrases that name a license or a claim.
PHRASES = [
    Template("cc-by", "cc by", 1.0, True),
    Template("gpl", "general public license", 1.0, True),
    Template("reserved", "all rights reserved", 1.0, True),
]
#: How short notices usually name a license, as in "Released under the MIT License."
NAMES = [
    Template(label, text, 1.0, True)
    for label, texts in {
        "mit": ["mit license", "mit licence", "mit licensed"],
        "apache-2.0": ["apache license 2 0", "apache license version 2 0", "apache license v2 0", "apache 2 0"],
        "bsd": ["bsd license", "bsd licence", "bsd licensed", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"],
        "gpl-notice": ["gnu gpl", "gpl license", "gpl licence", "gplv2", "gplv3", "gpl v2", "gpl v3"],
        "mpl-2.0": ["mozilla public license 2 0", "mozilla public license version 2 0", "mozilla public license v 2 0", "mpl 2 0"],
        "cc-license": ["creative commons license", "creative commons licence", "creative commons attribution"],
    }.items()
    for text in texts
]
#: Opening sentences of common license notices.
NOTICES = [
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-license", "This work is licensed under a Creative Commons Attribution International License"),
]
MATCH_FIELDS = ["label", "start", "share", "phrase"]
MATCH_TYPE = "array<struct<label: string, start: int, share: double, phrase: boolean>>"


class Index:
    """Templates with their words in corpus order, and the templates that each prefix word leads to."""

    def __init__(self, templates: list[Template], frequency: dict[int, int]):
        cut = cut_words(pa.array([t.text for t in templates], pa.string()), ALPHANUMERIC)
        texts = [cut.keys[a:b] for a, b in zip(cut.rows, cut.rows[1:])]
        if not all(map(len, texts)):
            raise ValueError("a template needs at least one word")
        self.templates, self.vocabulary = templates, Vocabulary(cut.keys)
        counts = np.array([frequency.get(int(k), 0) for k in self.vocabulary.keys], np.int64)
        self.place = np.empty(len(counts), np.int32)  # of each word in the corpus order
        self.place[np.lexsort([self.vocabulary.keys, counts])] = np.arange(len(counts))
        self.texts = [self.place[self.vocabulary.number(t)] for t in texts]
        self.words = [np.unique(t) for t in self.texts]  # rarest first
        self.needed = [ceil(t.share * len(w) - 1e-9) for t, w in zip(templates, self.words)]
        self.stride = max(map(len, texts))  # a block is twice as long, so every template fits into one
        self.prefixes: dict[int, list[int]] = {}
        for k, (words, needed) in enumerate(zip(self.words, self.needed)):
            for word in words[: len(words) - needed + 1]:
                self.prefixes.setdefault(int(word), []).append(k)
        self.starts_pair = np.zeros(len(counts) + 1, bool)  # the last is for words outside the vocabulary
        self.starts_pair[list(self.prefixes)] = True


def _candidates(numbers: np.ndarray, words: Words, index: Index) -> list[np.ndarray]:
    """For each template, the starts of the blocks that hold one of its prefix words."""
    places = np.flatnonzero(index.starts_pair[numbers])
    row_start = words.rows[np.searchsorted(words.rows, places, "right") - 1]
    block = (places - row_start) // index.stride
    out: list[list[np.ndarray]] = [[] for _ in index.templates]
    for word, templates in index.prefixes.items():
        here = numbers[places] == word
        if here.any():
            later = row_start[here] + block[here] * index.stride
            earlier = np.maximum(later - index.stride, row_start[here])
            for k in templates:
                out[k] += [later, earlier]
    return [np.unique(np.concatenate(x)) if x else np.zeros(0, np.int64) for x in out]


def _shares(blocks: np.ndarray, index: Index, k: int) -> np.ndarray:
    """Share of the template's words in each block; 0 where a filter rules the pair out."""
    words, needed = index.words[k], index.needed[k]
    ordered = np.sort(np.where(blocks < 0, np.int32(2**30), blocks), axis=1)
    fresh = np.diff(ordered, axis=1, prepend=-1) != 0
    fresh &= ordered < 2**30
    shared = fresh & np.isin(ordered, words[: len(words) - needed + 1])
    first = np.where(shared.any(1), shared.argmax(1), ordered.shape[1] - 1)
    after = (fresh & (np.arange(ordered.shape[1]) >= first[:, None])).sum(1)  # length and position
    out = np.zeros(len(blocks))
    pairs = np.flatnonzero(after >= needed)
    held = (fresh[pairs] & np.isin(ordered[pairs], words)).sum(1)
    out[pairs] = np.where(held >= needed, held / len(words), 0)
    return out


def _find(words: Words, index: Index) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each template, where it was found (word of the batch) and the share of its words."""
    numbers = index.vocabulary.number(words.keys)
    numbers = np.where(numbers < 0, -1, index.place[numbers])
    width = np.arange(2 * index.stride)
    for k, starts in enumerate(_candidates(numbers, words, index)):
        for lo in range(0, len(starts), 4096):
            start = starts[lo : lo + 4096]
            end = words.rows[np.searchsorted(words.rows, start, "right")]
            at = start[:, None] + width
            blocks = np.where(at < end[:, None], numbers[np.minimum(at, len(numbers) - 1)], -1)
            share = _shares(blocks, index, k)
            start, blocks, share = start[share > 0], blocks[share > 0], share[share > 0]
            if index.templates[k].phrase and len(start):
                phrase = index.texts[k]
                whole = np.ones((len(start), blocks.shape[1] - len(phrase) + 1), bool)
                for i, word in enumerate(phrase):
                    whole &= blocks[:, i : i + whole.shape[1]] == word
                start = np.unique((start[:, None] + np.arange(whole.shape[1]))[whole])
                share = np.ones(len(start))
            yield k, start, share


def _document_frequencies(df: DataFrame, text: str, templates: list[Template]) -> dict[int, int]:
    """In how many texts each word of the templates occurs."""
    vocabulary = Vocabulary(cut_words(pa.array([t.text for t in templates], pa.string()), ALPHANUMERIC).keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.keys), np.int64)
        for batch in small_batches(batches, text):
            words = cut_words(batch.column(text), ALPHANUMERIC)
            numbers = vocabulary.number(words.keys)
            pairs = np.unique(words.row_of_word()[numbers >= 0] * len(total) + numbers[numbers >= 0])
            total += np.bincount(pairs % len(total), minlength=len(total))
        yield pa.RecordBatch.from_arrays([vocabulary.keys.view(np.int64), total], names=["word", "n"])

    counts = df.select(text).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word % 2**64: r.n for r in counts.collect()}  # one row for each template word


def scan_licenses(df: DataFrame, templates: list[Template], text: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses`` to every row: all the places where a template was found.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased. For a phrase,
    ``start`` is its first word (from 0) at every place where its words stand consecutively. For
    any other template it is the start of each block that holds at least the template's ``share``
    of its distinct words, and ``share`` is what the block holds. Null and empty texts have no
    words and no licenses. Other columns and repeated rows pass through; columns named like a
    result are replaced. The texts are read twice and never shuffled.
    """
    df = without(df, ["n_words", "licenses"])
    frequency = _document_frequencies(df, text, templates)

    def start():
        index = Index(templates, frequency)
        labels, phrases = pa.array([t.label for t in templates]), pa.array([t.phrase for t in templates])

        def compute(column: pa.Array) -> list:
            words = cut_words(column, ALPHANUMERIC)
            found = [(np.full(len(s), k), s, share) for k, s, share in _find(words, index)] if len(words.keys) else []
            which, place, share = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
            order = np.lexsort([which, place])
            which, place, share = pa.array(which[order]), place[order], share[order].astype(np.float64)
            row = np.searchsorted(words.rows, place, "right") - 1
            columns = [labels.take(which), pa.array(place - words.rows[row], pa.int32()), share, phrases.take(which)]
            matches = pa.StructArray.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], MATCH_FIELDS)
            return [np.diff(words.rows), pa.ListArray.from_arrays(np.searchsorted(place, words.rows).astype(np.int32), matches)]

        return compute

    return with_text_columns(df, text, f"n_words long, licenses {MATCH_TYPE}", start)
