"""Finding licence notices in documents by the share of a template's words that stand together."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import text_bytes, words
from eventide.sources.tables import read_table


@dataclass(frozen=True)
class Template:
    """A notice and its label. ``phrase``: its words must stand consecutively."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("mit", "under the mit license", phrase=True),
    Template("apache-2", "apache license version 2", phrase=True),
    Template("cc-by-nc", "cc by nc", phrase=True),
)

# Opening notices of common licences, in their official wording.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
             "and associated documentation files, to deal in the Software without restriction"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in "
             "compliance with the License. You may obtain a copy of the License at"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0"),
    Template("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the "
             "GNU General Public License as published by the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 "
             "International License"),
    Template("all-rights-reserved", "All rights reserved"),
)

_FOUND = "struct<n_words:bigint,matches:array<struct<label:string,phrase:boolean,first:bigint,last:bigint,share:double>>>"


class NoticeJoin:
    """Joins blocks of a document's words with templates on the share of the template's distinct words in them.

    A block is any run of as many words as the template has. Tokens are ordered
    by how rare they are in the corpus. A block that holds enough of a template
    must hold one of its rarest few (prefix filter), and the words that come
    later in that order must suffice (positional filter). A text with fewer
    words than that is left out (length filter). What remains is counted exactly.
    """

    def __init__(self, templates: tuple[Template, ...], threshold: float, frequency: dict[bytes, int]):
        self.prefixes: dict[bytes, list[tuple[int, int]]] = {}
        self.templates = []
        for template in templates:
            text = words(template.text.encode())
            tokens = sorted(set(text), key=lambda w: (frequency.get(w, 0), w))
            needed = len(tokens) if template.phrase else max(1, math.ceil(threshold * len(tokens) - 1e-9))
            for place, token in enumerate(tokens[:len(tokens) - needed + 1]):
                self.prefixes.setdefault(token, []).append((len(self.templates), len(tokens) - place))
            self.templates.append((template, text, tokens, needed))

    def find(self, found: list[bytes]) -> list[dict]:
        """The best block of every place where a template's share reaches the threshold."""
        near: dict[int, list[int]] = {}
        for token in self.prefixes.keys() & set(found):
            joined = [t for t, remaining in self.prefixes[token]
                      if remaining >= self.templates[t][3] and len(found) >= self.templates[t][3]]
            at = -1
            for _ in range(found.count(token)):
                at = found.index(token, at + 1)
                for t in joined:
                    near.setdefault(t, []).append(at)
        matches = []
        for t, places in near.items():
            template, text, tokens, needed = self.templates[t]
            if template.phrase:
                shift = text.index(tokens[0])  # all words are needed, so only the rarest leads here
                starts = {p - shift for p in places if p >= shift and found[p - shift:p - shift + len(text)] == text}
                matches += [self._match(template, s, s + len(text) - 1, 1.0) for s in starts]
            else:
                matches += self._blocks(template, len(text), frozenset(tokens), needed, sorted(places), found)
        return sorted(matches, key=lambda m: (m["first"], m["label"], m["last"]))

    @staticmethod
    def _match(template: Template, first: int, last: int, share: float) -> dict:
        return {"label": template.label, "phrase": template.phrase, "first": first, "last": last, "share": share}

    def _blocks(self, template: Template, size: int, tokens: frozenset[bytes], needed: int, places: list[int],
                found: list[bytes]) -> Iterator[dict]:
        """Slide a block over the words around the candidate places; overlapping hits give their best one."""
        begin, best = 0, None
        for place in places:
            begin = max(begin, place - size + 1)
            for start in range(begin, min(place, max(0, len(found) - size)) + 1):
                block = found[start:start + size]
                share = len(tokens.intersection(block))
                if share < needed:
                    continue
                if best and start > best[1] + size - 1:
                    yield self._match(template, best[1], min(best[1] + size, len(found)) - 1, best[0] / len(tokens))
                    best = None
                if not best or share > best[0]:
                    best = share, start
            begin = max(begin, place + 1)
        if best:
            yield self._match(template, best[1], min(best[1] + size, len(found)) - 1, best[0] / len(tokens))


def token_frequency(docs: DataFrame, templates: tuple[Template, ...], text_col: str = "text") -> dict[bytes, int]:
    """How often each word of the templates stands in all texts; as many rows as the templates have words."""
    known = frozenset(w for t in templates for w in words(t.text.encode()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                seen.update(filter(known.__contains__, words(text.as_py())))
        yield pa.RecordBatch.from_pydict({"token": pa.array(seen.keys(), pa.binary()),
                                          "n": pa.array(seen.values(), pa.int64())})

    counted = docs.select(text_bytes(text_col).alias("text")).mapInArrow(count, "token binary, n bigint")
    return {bytes(r.token): r.n for r in counted.groupBy("token").agg(F.sum("n").alias("n")).collect()}


def notices(text: str | Column, frequency: dict[bytes, int], templates: tuple[Template, ...] = PHRASES + NOTICES,
            threshold: float = 0.8) -> Column:
    """A text's ``n_words`` and its ``matches``: label, whether a phrase, first and last word (from 0) and share.

    ``frequency`` orders the templates' words (see ``token_frequency``); it
    decides how much is compared, never what is found. A null text has no words.
    """
    match = pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("first", pa.int64()), ("last", pa.int64()),
                       ("share", pa.float64())])

    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        join, sizes, matches = NoticeJoin(templates, threshold, frequency), [], []
        for text in texts:
            found = words(text.as_py())
            sizes.append(len(found))
            matches.append(join.find(found))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(matches, pa.list_(match))],
                                          ["n_words", "matches"])

    return scan(text_bytes(text))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Per document its licence labels: those of exact phrases, and those that similar notices add.

    ``score`` is the largest share of a notice's words found together, 1 for a phrase.
    """
    docs = read_table(spark, tables, "documents")
    found = docs.select("doc_id", notices("text", token_frequency(docs, PHRASES + NOTICES)).alias("found"))
    matches, labels = F.col("found.matches"), lambda m: F.array_join(F.array_sort(F.array_distinct(m["label"])), ",")
    phrases = F.filter(matches, lambda m: m["phrase"])
    return found.select(
        "doc_id", "found.n_words", F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["first"]).alias("first_word"), F.array_max(phrases["first"]).alias("last_word"),
        labels(phrases).alias("base_labels"), labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["share"]), F.lit(0.0)).alias("score"))
