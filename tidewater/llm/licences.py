"""Licence notices found through an index of their rarest words.

Each notice is a template with mandatory key phrases.  The index holds, for every
phrase, its word with the highest inverse document frequency and the place of that
word in the template.  A file is looked up by those words only; postings that
agree on where the template would begin are intersected, and the notice counts
when every key phrase stands word for word at its place.  Of notices that begin
their phrases at the same word only the longest counts, so CC BY-NC-SA is not CC BY-NC.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose places are counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Standard notices: label and wording, with the mandatory phrases between bars.  A licence has one for each usual form.
NOTICES = [
    ("apache-2.0", "licensed under the |apache license version 2 0|"),
    ("apache-2.0", "|you may not use this file except in compliance with the license| you may obtain a copy of |the license at http www apache org licenses license 2 0|"),
    ("gpl-3.0", "licensed under the |gnu general public license version 3|"),
    ("gpl-2.0", "licensed under the |gnu general public license version 2|"),
    ("gpl-or-later", "this program is |free software you can redistribute it and or modify it| under the terms of |the gnu general public license as published by the free software foundation| either version 3 of the license or at your option |any later version|"),
    ("lgpl", "under the terms of the |gnu lesser general public license|"),
    ("agpl", "under the terms of the |gnu affero general public license|"),
    ("mit-grant", "|permission is hereby granted free of charge to any person obtaining a copy of this software| and associated documentation files the software |to deal in the software without restriction| including without limitation the rights to |use copy modify merge publish distribute sublicense and or sell copies of the software|"),
    ("bsl-1.0", "|permission is hereby granted free of charge to any person or organization obtaining a copy of the software| and accompanying documentation covered by this license the software |to use reproduce display distribute execute and transmit the software|"),
    ("bsl-1.0", "distributed under the |boost software license version 1 0|"),
    ("bsd", "|redistribution and use in source and binary forms with or without modification are permitted| provided that |the following conditions are met|"),
    ("bsd-3-clause", "|neither the name of the copyright holder nor the names of its contributors| may be used to |endorse or promote products derived from this software|"),
    ("isc", "|permission to use copy modify and or distribute this software| for any purpose with or without fee is hereby granted provided that |the above copyright notice and this permission notice appear in all copies|"),
    ("zlib", "|this software is provided as is without any express or implied warranty| in no event will |the authors be held liable for any damages arising from the use of this software|"),
    ("mpl-2.0", "subject to the terms of the |mozilla public license v 2 0|"),
    ("cc-by-nc", "licensed under |cc by nc|"),
    ("cc-by-sa", "licensed under |cc by sa|"),
    ("cc-by-nd", "licensed under |cc by nd|"),
    ("cc-by-nc-sa", "licensed under |cc by nc sa|"),
    ("cc-by-nc-nd", "licensed under |cc by nc nd|"),
    ("cc-by-nc", "licensed under a |creative commons attribution noncommercial|"),
    ("cc-by-sa", "licensed under a |creative commons attribution sharealike|"),
    ("cc-by-nd", "licensed under a |creative commons attribution noderivatives|"),
    ("cc-by-nc-sa", "licensed under a |creative commons attribution noncommercial sharealike|"),
    ("cc-by-nc-nd", "licensed under a |creative commons attribution noncommercial noderivatives|"),
    ("cc0", "|cc0 1 0 universal|"),
    ("unlicense", "this is |free and unencumbered software released into the public domain| anyone is free to |copy modify publish use compile sell or distribute this software|"),
]
#: Lower-cases A-Z and turns every other ASCII byte that is no letter or digit into a space.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes | None) -> list[bytes]:
    return text.translate(FOLD).split() if text else []


def _templates() -> list[tuple[str, bool, list[bytes], list[tuple[int, int]]]]:
    """Label, whether its places are counted, words, and the (start, end) of each key phrase."""
    out = [(label, True, p.encode().split(), [(0, len(p.split()))]) for p, label in PHRASES.items()]
    for label, notice in NOTICES:
        all_words, spans = [], []
        for i, part in enumerate(notice.split("|")):
            own = part.encode().split()
            if i % 2:
                spans.append((len(all_words), len(all_words) + len(own)))
            all_words += own
        out.append((label, False, all_words, spans))
    return out


def word_documents(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many documents each word of a fixed vocabulary stands."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = Counter()
        for b in batches:
            for text in b["text"]:
                seen.update(vocabulary.intersection(words(text)))
        yield pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    rows = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "word binary, n long")
    return {bytes(r.word): r.n for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document, over its whole text.

    doc_id, n_words, n_base (places of the counted phrases), first_word and
    last_word (their smallest and largest start), base_labels, labels (with those
    of whole notices) and score: the share of the best notice's word weight that
    stands in place, 0 without a licence.  Null and empty texts have no words, null
    places and empty labels; repeated rows stay.
    """
    templates = _templates()
    vocabulary = {w for _, _, ws, _ in templates for w in ws}
    seen, total = word_documents(docs, vocabulary), docs.count()
    idf = {w: math.log((total + 1) / (seen.get(w, 0) + 0.5)) for w in vocabulary}
    index = defaultdict(list)
    for t, (_, _, ws, spans) in enumerate(templates):
        for k, (a, b) in enumerate(spans):
            rarest = max(range(a, b), key=lambda i: (idf[ws[i]], -i))
            index[ws[rarest]].append((t, k, rarest))
    index = dict(index)
    weight = [sum(idf[w] for w in ws) or 1.0 for _, _, ws, _ in templates]

    def scan(text: bytes | None) -> tuple:
        file = words(text)
        hits = index.keys() & set(file)
        if not hits:
            return len(file), 0, None, None, "", "", 0.0
        begins = defaultdict(set)  # template and where it would begin: the phrases found there
        for at, word in enumerate(file):
            for t, k, place in index[word] if word in hits else ():
                a, b = templates[t][3][k]
                if at >= place - a and file[at - place + a : at - place + b] == templates[t][2][a:b]:
                    begins[t, at - place].add(k)
        places, base, notices, score = [], set(), {}, 0.0
        for (t, begin), phrases in begins.items():
            label, counted, ws, spans = templates[t]
            if len(phrases) < len(spans):
                continue
            if counted:
                places.append(begin)
                base.add(label)
            else:
                first = begin + spans[0][0]
                notices[first] = max(notices.get(first, (0, "")), (begin + spans[-1][1] - first, label))
            score = max(score, sum(idf[w] for i, w in enumerate(ws, begin) if 0 <= i < len(file) and file[i] == w) / weight[t])
        labels = base | {label for _, label in notices.values()}
        ends = (min(places), max(places)) if places else (None, None)
        return len(file), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), min(1.0, score)

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame([scan(t) for t in texts], columns=names)
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    kinds = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    found = F.pandas_udf(scans, kinds)(F.col("text").cast("binary"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
