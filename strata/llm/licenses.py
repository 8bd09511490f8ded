"""Licence statements and notices in texts: MinHash over word windows, exact shingle containment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import code_points, mix64, slices

#: Words in a shingle, share of a template's shingles that a passage must hold.
SHINGLE, CONTAINMENT = 5, 0.8
#: A window starts at every tenth of its length, so one that holds 0.8 of a template has a
#: Jaccard similarity of 0.6 to it at least, and shares a band with probability 0.999.
BANDS, ROWS = 16, 2

#: Standard statements and notices (identifier, text) by which works name their licence.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
        " License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any"
        " later version.",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
        " following conditions are met:",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
        " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
]

#: True for the ASCII characters that words consist of; all beyond ASCII count as letters.
IN_WORD = np.array([chr(i).isalnum() for i in range(128)] + [True])


def word_shingles(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each run of ``SHINGLE`` words (ASCII letters in lower case), and where each word starts and ends."""
    inside = IN_WORD[np.minimum(codes, 128)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    if len(starts) < SHINGLE:
        return np.zeros(0, np.uint64), starts, ends
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes).astype(np.uint64)
    place = np.arange(len(codes), dtype=np.uint64) - np.repeat(
        np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(codes)]]))
    ).astype(np.uint64)
    letters = ((place + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15) ^ lower) * np.uint64(0xD6E8FEB86659FD93)
    letters ^= letters >> np.uint64(32)
    letters *= inside
    words = mix64(np.add.reduceat(letters, starts))
    hashed = np.zeros(len(words) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        hashed = hashed * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(hashed)]
    return mix64(hashed), starts, ends


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of the last axis, ``BANDS`` x ``ROWS``."""
    seeds = mix64(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
    least = np.stack([mix64(shingles ^ s).min(axis=-1) for s in seeds], axis=-1)
    return least.reshape(*least.shape[:-1], BANDS, ROWS)


class Templates:
    """Templates with their shingles and signatures."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.known = []
        for name, text in templates:
            shingles = np.unique(word_shingles(code_points([text])[0])[0])
            if not len(shingles):
                raise ValueError(f"a template needs {SHINGLE} words: {text!r}")
            self.known.append((name, shingles, signature(shingles)))
        self.all = np.unique(np.concatenate([s for _, s, _ in self.known]))
        #: Marks the low bits of template shingles: most shingles of a text are told apart by it.
        self.low = np.zeros(1 << 16, bool)
        self.low[self.all & np.uint64(0xFFFF)] = True

    def find(self, text_shingles: np.ndarray) -> list[tuple[str, int, int, float]]:
        """Licence, first and last shingle and containment of the passages in a text.

        A window can only share a minimum with a template whose shingle it holds, so only
        windows around such shingles are signed.
        """
        found: list[tuple[str, int, int, float]] = []
        for name, shingles, signed in self.known:
            hits = np.flatnonzero(np.isin(text_shingles, shingles))
            if not len(hits):
                continue
            size = len(shingles)
            step = max(1, size // 10)
            starts = np.unique((hits[:, None] - np.arange(0, size + step, step)) // step * step)
            starts = starts[(starts > -size) & (starts < len(text_shingles))]
            for start in starts.tolist():
                window = text_shingles[max(0, start) : start + size]
                if (signature(window) == signed).all(axis=1).any():
                    # The passage itself may begin between two windows.
                    around = range(max(0, start - step), max(0, start + step) + 1)
                    share, first = max((len(np.intersect1d(text_shingles[s : s + size], shingles)), -s) for s in around)
                    if share >= CONTAINMENT * size:
                        held = np.flatnonzero(np.isin(text_shingles[-first : size - first], shingles)) - first
                        found.append((name, int(held[0]), int(held[-1]), share / size))
        found.sort(key=lambda f: (f[1] - f[2], -f[3], f))
        kept: list[tuple[str, int, int, float]] = []
        for f in found:  # the longest passage stands for all that overlap it
            if all(f[2] < k[1] or f[1] > k[2] for k in kept if k[0] == f[0]):
                kept.append(f)
        return sorted(kept, key=lambda f: f[1])


def license_statements(
    documents: DataFrame,
    templates: list[tuple[str, str]] = TEMPLATES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``id``, ``license``, ``start``, ``end`` (characters, end exclusive) and ``containment`` of each statement.

    Windows as long as a template, overlapping by nine tenths, meet it if a band of their
    MinHash signatures agrees; they match if they hold at least 0.8 of its five-word
    shingles. Letters' case and all signs between words are ignored. Null, empty and short
    texts hold none; repeated rows and null ids give rows like others.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Templates(templates)
        for part in slices(batches, "text"):
            codes, text_starts = code_points([t or "" for t in part.column("text").to_pylist()])
            shingles, starts, ends = word_shingles(codes)
            rows: list[int] = []
            found: list[tuple[str, int, int, float]] = []
            near = np.flatnonzero(known.low[shingles & np.uint64(0xFFFF)])
            near = near[np.isin(shingles[near], known.all)]
            for i in np.unique(np.searchsorted(text_starts, starts[near], "right") - 1).tolist():
                first, until = np.searchsorted(starts, text_starts[i : i + 2]).tolist()
                for name, a, b, share in known.find(shingles[first : until - SHINGLE + 1]):
                    rows.append(i)
                    span = starts[first + a] - text_starts[i], ends[first + b + SHINGLE - 1] - text_starts[i]
                    found.append((name, *map(int, span), share))
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.float64())
            columns = [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)]
            yield pa.record_batch(
                [part.column("id").take(pa.array(rows, pa.int64())), *columns], ["id", "license", "start", "end", "containment"]
            )

    rows = documents.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(scan, "id bigint, license string, start bigint, end bigint, containment double")
