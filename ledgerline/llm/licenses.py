"""Finding licence notices with a positional index of rare words.

Each notice of a known licence has a key phrase. The rarest words of each key phrase
(by how many documents of the corpus have them) are indexed with their position. In a
document they vote for a notice and for the place where it would begin; where all
agree, the whole key phrase must stand at its very place, and the share of the notice's
words found there is the score. So a notice is found wherever its key phrase stands,
whatever else the document says. A few short phrases are licence statements by
themselves and are found wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.packed import MARKS, flat_bytes, text_parts, word_hashes
from ledgerline.sources.tables import read_table

# Phrases that state a licence by themselves, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _gnu_notices(label: str, kind: str, version: str) -> list[tuple[str, str, str]]:
    """The one-line notice of a GNU licence and the headers of files under it, with or without later versions."""
    name, publisher = f"gnu {kind} public license", "as published by the free software foundation"
    header = f"is free software you can redistribute it and or modify it under the terms of the {name} {publisher}"
    return [
        (label, f"this work is licensed under the {name} version {version}", f"{name} version {version}"),
        (label, f"{header} version {version} of the license", f"{name} {publisher} version {version}"),
        (label, f"{header} either version {version} of the license or at your option any later version",
         f"{name} {publisher} either version {version}"),
    ]


# Licence label, notice, and the phrase in it that must be there.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    *_gnu_notices("gpl-2", "general", "2"), *_gnu_notices("gpl-3", "general", "3"),
    *_gnu_notices("lgpl-2.1", "lesser general", "2 1"), *_gnu_notices("lgpl-3", "lesser general", "3"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files", "permission is hereby granted free of charge to any person"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1", "mozilla public license version 1 1"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("mpl-2", "this file is subject to the terms of the mozilla public license version 2 0", "mozilla public license version 2 0"),
    # Creative Commons licences by their conditions, each with its versions.
    *((label, f"this work is licensed under a creative commons attribution {conditions}{version} license",
       f"creative commons attribution {conditions}{version[:3]}")
      for label, conditions in (("cc-by", ""), ("cc-by-nc", "noncommercial "), ("cc-by-nc-nd", "noncommercial noderivatives "),
                                ("cc-by-nc-sa", "noncommercial sharealike "), ("cc-by-nd", "noderivatives "),
                                ("cc-by-sa", "sharealike "))
      for version in ("4 0 international", "3 0 unported", "2 0 generic")),
]
# Words of each key phrase that are looked up, rarest first; all must agree on the notice's place.
RARE_WORDS = 3


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' words in order, A-Z lower-cased, and the words of each text."""
    return word_hashes(*flat_bytes(texts), MARKS, fold_case=True)


def _phrase(text: str) -> np.ndarray:
    return _words(pa.array([text]))[0]


def _stands_at(words: np.ndarray, owner: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where all of a phrase's words follow each other in one text."""
    place = np.flatnonzero(words[:len(words) - len(phrase) + 1] == phrase[0]) if len(words) >= len(phrase) else np.zeros(0, np.int64)
    place = place[owner[place] == owner[place + len(phrase) - 1]]
    for step, word in enumerate(phrase[1:], 1):
        place = place[words[place + step] == word]
    return place


def key_words() -> np.ndarray:
    """The hashes of all words in the key phrases of ``NOTICES``, in order."""
    return np.unique(np.concatenate([_phrase(key) for _, _, key in NOTICES]))


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """For each of ``key_words``, how many documents of the whole corpus have it."""
    known = key_words()

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(known), np.int64)
        for part in text_parts(batches, "text"):
            words, counts = _words(part.column("text"))
            owner = np.repeat(np.arange(len(counts)), counts)
            word = np.minimum(np.searchsorted(known, words), len(known) - 1)
            hit = known[word] == words
            pairs = np.unique(owner[hit] * len(known) + word[hit])
            found += np.bincount(pairs % len(known), minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(found)], ["word", "docs"])

    rows = docs.select("text").mapInArrow(per_task, "word long, docs long").groupBy("word").agg(F.sum("docs")).collect()
    total = np.zeros(len(known), np.int64)
    for word, count in rows:
        total[word] = count
    return total


class NoticeIndex:
    """The rarest words of each notice's key phrase, with their notice and position."""

    def __init__(self, frequencies: np.ndarray) -> None:
        known = key_words()
        self.notices = [_phrase(notice) for _, notice, _ in NOTICES]
        self.keys, entries = [], []
        for n, (words, (_, _, key)) in enumerate(zip(self.notices, NOTICES)):
            wanted = _phrase(key)
            offset = int(_stands_at(words, np.zeros(len(words)), wanted)[0])
            self.keys.append((offset, wanted))
            rarest = np.argsort(frequencies[np.searchsorted(known, wanted)], kind="stable")[:RARE_WORDS]
            entries += [(wanted[q], n, offset + int(q)) for q in rarest]
        entries.sort()
        hashes = np.array([word for word, _, _ in entries])
        self.notice, self.position = np.array([entry[1:] for entry in entries]).T
        self.known, first = np.unique(hashes, return_index=True)
        self.first = np.append(first, len(entries))

    def find(self, words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """``(text, notice, share of its words)`` for every notice found in the texts."""
        owner, begins = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
        word = np.minimum(np.searchsorted(self.known, words), len(self.known) - 1)
        place = np.flatnonzero(self.known[word] == words)
        word = word[place]
        sizes = self.first[word + 1] - self.first[word]
        entry = np.repeat(self.first[word] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        begin = np.repeat(place, sizes) - self.position[entry]
        votes, agreeing = np.unique((begin + len(words)) * len(NOTICES) + self.notice[entry], return_counts=True)
        for vote in votes[agreeing == RARE_WORDS].tolist():
            start, notice = vote // len(NOTICES) - len(words), vote % len(NOTICES)
            offset, key = self.keys[notice]
            if start + offset < 0 or start + offset + len(key) > len(words):
                continue
            doc = int(owner[start + offset])
            low, high = max(start, int(begins[doc])), min(start + len(self.notices[notice]), int(begins[doc] + counts[doc]))
            if start + offset + len(key) <= high and (words[start + offset:start + offset + len(key)] == key).all():
                same = words[low:high] == self.notices[notice][low - start:high - start]
                yield doc, notice, float(same.sum() / len(self.notices[notice]))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score)`` for every document.

    Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased.
    ``n_base`` counts the places where a phrase of ``PHRASES`` stands,
    ``first_word`` and ``last_word`` are the first and last word at which one begins
    (null without any). Labels are distinct, sorted and joined by commas, empty
    without any; ``labels`` adds those of notices found. ``score`` is 1 with a phrase,
    else the best notice's share of words found. Rows are kept one for one.
    """
    index = NoticeIndex(document_frequencies(docs))
    phrases = [(_phrase(phrase), label) for phrase, label in PHRASES.items()]
    kinds = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                       ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_parts(batches, "text"):
            words, counts = _words(part.column("text"))
            owner, begins = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
            places: dict[int, list[int]] = {}
            base: dict[int, set[str]] = {}
            labels: dict[int, set[str]] = {}
            scores = np.zeros(len(counts))
            for phrase, label in phrases:
                for place in _stands_at(words, owner, phrase).tolist():
                    doc = int(owner[place])
                    places.setdefault(doc, []).append(place - int(begins[doc]))
                    base.setdefault(doc, set()).add(label)
                    labels.setdefault(doc, set()).add(label)
                    scores[doc] = 1
            for doc, notice, share in index.find(words, counts):
                labels.setdefault(doc, set()).add(NOTICES[notice][0])
                scores[doc] = max(scores[doc], share)
            rows = range(len(counts))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(counts, pa.int64()),
                pa.array([len(places.get(i, ())) for i in rows], pa.int64()),
                pa.array([min(places[i]) if i in places else None for i in rows], pa.int64()),
                pa.array([max(places[i]) if i in places else None for i in rows], pa.int64()),
                pa.array([",".join(sorted(base.get(i, ()))) for i in rows], pa.string()),
                pa.array([",".join(sorted(labels.get(i, ()))) for i in rows], pa.string()), pa.array(scores)], schema=kinds)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        per_task, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
                  "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in every text of the ``documents`` table."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
