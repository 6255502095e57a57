"""Detection of licence notices by ordered signature rules.

Rules are regular expressions over a text's normalised words (lower case,
joined by single spaces). A keyword search picks the few texts, and for each
the few rules, worth matching. Where detections overlap, one that lies within
another of the same or a higher priority is dropped.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# Plain phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_CC = ("1 0", "2 0", "2 5", "3 0", "4 0")
_CC_PARTS = {"nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
# Name pattern, label, keyword, versions, and whether name and version alone make a notice.
FAMILIES = [
    ("apache(?: software)?", "apache", "apache", ("1 0", "1 1", "2 0", "2"), False),
    ("mit", "mit", "mit", (), False),
    ("isc", "isc", "isc", (), False),
    ("zlib", "zlib", "zlib", (), False),
    ("bsd", "bsd", "bsd", ("2 clause", "3 clause", "4 clause", "0 clause"), True),
    *[(f"{names} bsd", f"bsd-{n}-clause", "bsd", (), False) for n, names in (
        ("0", "(?:0|zero) clause"), ("2", "(?:(?:2|two) clause|simplified)"), ("3", "(?:(?:3|three) clause|new|modified|revised)"), ("4", "(?:(?:4|four) clause|original)"),
    )],
    ("mozilla public", "mpl", "mozilla", ("1 0", "1 1", "2 0"), False),
    ("mpl", "mpl", "mpl", ("1 0", "1 1", "2 0"), True),
    ("eclipse public", "epl", "eclipse", ("1 0", "2 0"), False),
    ("epl", "epl", "epl", ("1 0", "2 0"), False),
    ("gnu general public", "gpl", "gnu", ("1", "2", "3", "2 0", "3 0"), False),
    ("gnu (?:lesser|library) general public", "lgpl", "gnu", ("2", "2 0", "2 1", "3", "3 0"), False),
    ("gnu affero general public", "agpl", "affero", ("3", "3 0"), False),
    # The version may be written as part of the abbreviation's word.
    *[("(?:gnu )?gpl", "gpl", k, ("1", "2", "3", "1 0", "2 0", "3 0"), True) for k in ("gpl", "gplv1", "gplv2", "gplv3")],
    *[("(?:gnu )?lgpl", "lgpl", k, ("2", "2 0", "2 1", "3", "3 0"), True) for k in ("lgpl", "lgplv2", "lgplv3")],
    *[("(?:gnu )?agpl", "agpl", k, ("3", "3 0"), True) for k in ("agpl", "agplv3")],
    ("gnu free documentation", "gfdl", "documentation", ("1 1", "1 2", "1 3"), False),
    ("(?:gnu )?gfdl", "gfdl", "gfdl", ("1 1", "1 2", "1 3"), True),
    ("artistic", "artistic", "artistic", ("1 0", "2 0"), False),
    ("boost software", "boost", "boost", ("1 0",), False),
    ("open database", "odbl", "database", ("1 0",), False),
    ("odbl", "odbl", "odbl", ("1 0",), True),
    ("sil open font", "ofl", "font", ("1 0", "1 1"), False),
    ("common development and distribution", "cddl", "development", ("1 0", "1 1"), False),
    ("european union public", "eupl", "european", ("1 0", "1 1", "1 2"), False),
    ("creative commons zero", "cc0", "creative", ("1 0",), True),
    ("(?:creative commons )?cc0", "cc0", "cc0", ("1 0",), True),
    ("creativecommons org publicdomain zero", "cc0", "creativecommons", ("1 0",), True),
]
for _parts in ((), ("sa",), ("nc",), ("nd",), ("nc", "sa"), ("nc", "nd")):
    _short, _long = " ".join(("by", *_parts)), " ".join(("attribution", *[_CC_PARTS[x] for x in _parts]))
    _label = f"cc-{_short.replace(' ', '-')}"
    FAMILIES += [
        (f"cc {_short}", _label, "cc", _CC, True),
        (f"creative commons {_long}", _label, "creative", _CC, True),
        (f"creativecommons org licenses {_short}", _label, "creativecommons", _CC, True),
    ]
# Identifiers after "SPDX-License-Identifier:", with their labels; a version may follow.
SPDX = {
    "apache": "apache", "mit": "mit", "isc": "isc", "zlib": "zlib", "bsd": "bsd", "mpl": "mpl", "epl": "epl", "gpl": "gpl", "lgpl": "lgpl",
    "agpl": "agpl", "gfdl": "gfdl", "artistic": "artistic", "bsl": "boost", "odbl": "odbl", "ofl": "ofl", "cddl": "cddl", "eupl": "eupl",
    "unlicense": "unlicense", "cc0": "cc0", **{label.replace("-", " "): label for _, label, keyword, *_ in FAMILIES if keyword == "cc"},
}
_LICENCE = " (?:public )?licen[sc]e"
_BEFORE_VERSION = "(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?(?: version | v ?| |v)"
_PORT = "(?: (?:international|unported|generic|universal))?"
_TERMS = "under (?:the |an? )?(?:terms (?:and conditions )?of (?:the |an? )?)?"
# What may precede a licence's name, with the confidence of such a match.
NOTICES = [(f"licen[sc]ed {_TERMS}", 0.95), (f"(?:released|distributed|available|published) {_TERMS}", 0.9), ("", 0.7)]
# Notices without a family: pattern, label, keyword, confidence.
OTHERS = [
    ("all rights reserved", "reserved", "reserved", 0.8),
    ("copyright (?:c )?[12][0-9]{3}", "copyright", "copyright", 0.6),
    ("this work is in the public domain", "public-domain", "domain", 0.9),
    ("dedicated to the public domain", "public-domain", "domain", 0.9),
    ("this is free and unencumbered software released into the public domain", "unlicense", "unencumbered", 0.9),
    ("permission is hereby granted free of charge", "mit", "hereby", 0.9),
    ("permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted", "isc", "hereby", 0.9),
    ("this software is provided as is without any express or implied warranty in no event will the authors", "zlib", "implied", 0.9),
    ("redistribution and use in source and binary forms", "bsd", "redistribution", 0.9),
    ("neither the name of (?:[^ ]+ ){1,12}?nor the names of its contributors", "bsd-3-clause", "contributors", 0.9),
]
_OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def signature_rules() -> list[tuple[str, str, str, float, int]]:
    """(keyword, pattern, label, confidence, priority) of every rule; the pattern's group 1 holds the version, if any."""
    rules = [(keyword, f"{pattern}()", label, sure, 1) for pattern, label, keyword, sure in OTHERS]
    for (name, label, keyword, versions, clear), (lead, sure) in product(FAMILIES, NOTICES):
        # The first alternative that fits is taken, so longer versions go first.
        version = "|".join(sorted(versions, key=len, reverse=True)) or "(?!)"
        tail = f"(?:{_LICENCE})?(?:{_BEFORE_VERSION}({version}))?{_PORT}(?:{_LICENCE})?"
        # Without words such as "licensed under", the word licence has to follow, or a version if that is clear enough.
        follows = f"(?:{_BEFORE_VERSION}(?:{version}))?{_PORT}{_LICENCE} " + (f"|{_BEFORE_VERSION}(?:{version}) " if clear else "")
        rules.append((keyword, f"{lead}{name}{tail}" if lead else f"{name}(?={follows}){tail}", label, sure, 2))
    # The identifier itself or one that an operator joins to it.
    lead = "(?<=spdx license identifier |spdx license identifier [a-z0-9 ]{1,60} (?:or|and) )"
    rules += [("spdx", f"{lead}{name}(?: ([0-9] clause|[0-9] [0-9]|[0-9]))?", label, 0.95, 2) for name, label in SPDX.items()]
    return [(k, f"(?<= )(?:{p})(?= )", label, sure, priority) for k, p, label, sure, priority in rules]


def _starts(words: Column, phrase: str) -> Column:
    parts = phrase.split()
    def here(w: Column, i: Column) -> Column:
        found = w == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & F.coalesce(F.get(words, i + k) == part, F.lit(False))
        return found
    return F.filter(F.transform(words, lambda w, i: F.when(here(w, i), i)), lambda i: i.isNotNull())


def scanned(docs: DataFrame) -> DataFrame:
    """Licence labels of each document (doc_id, text).

    Returns doc_id, n_words, n_base (places of the plain phrases), first_word
    and last_word (their first and last start, in words from 0), base_labels,
    labels (those of the signature rules too) and score, the highest
    confidence of a detection. Labels are distinct, sorted, comma-joined.

    Null and blank texts have no words, empty labels, score 0 and null
    positions. Documents with a null doc_id get the plain phrases' labels
    only. Repeated rows are returned as often as they occur. Other columns
    are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keywords = sorted({k for k, *_ in signature_rules()} | {p.split()[-1] for p in PHRASES})
    docs = docs.select("doc_id", text.alias("text"))
    hit = F.col("text").rlike("(?i)(?:^|[^a-z0-9])(?:" + "|".join(keywords) + ")(?:[^a-z0-9]|$)")
    split = F.array_remove(F.split("text", _OTHER), "")
    docs = docs.withColumn("n_words", F.size(split).cast("long"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Only texts with a keyword are normalised; the others have no words here.
    docs = docs.withColumn("words", F.when(hit, F.array_remove(F.split(F.translate("text", upper, upper.lower()), _OTHER), "")))
    for n, phrase in enumerate(PHRASES):
        docs = docs.withColumn(f"at{n}", F.coalesce(_starts(F.col("words"), phrase), F.array().cast("array<int>")))
    places = F.concat(*[F.col(f"at{n}") for n in range(len(PHRASES))])
    base = F.array_compact(F.array(*[F.when(F.size(f"at{n}") > 0, label) for n, label in enumerate(PHRASES.values())]))
    plain = docs.select(
        "doc_id", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"), base.alias("base"),
    )

    rules = F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(("keyword", "pattern", "label", "sure", "priority"), r, strict=True)]) for r in signature_rules()])
    rules = docs.sparkSession.range(1).select(F.inline(rules))
    line = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    texts = docs.where("words is not null and doc_id is not null").select(
        "doc_id", line.alias("line"), F.explode(F.array_intersect("words", F.array(*map(F.lit, keywords)))).alias("keyword")
    )
    # The lengths of the parts between matches and of the matches themselves add up to each detection's place.
    hits = F.arrays_zip(F.expr("regexp_extract_all(line, pattern, 0)").alias("hit"), F.expr("regexp_extract_all(line, pattern, 1)").alias("version"), F.expr("split(line, pattern)").alias("gap"))
    matched = texts.join(F.broadcast(rules), "keyword").where(F.expr("line rlike pattern"))
    matched = matched.select("doc_id", F.xxhash64("line").alias("text"), "pattern", "label", "sure", "priority", F.posexplode(hits).alias("nth", "at"))
    each = ["doc_id", "text", "pattern", "label", "sure", "priority", "nth"]
    # Repeated rows count once.
    matched = matched.where("at.hit is not null").select(*each, "at.version", F.length("at.hit").alias("size"), F.length("at.gap").alias("gap")).distinct()
    end = F.sum(F.col("gap") + F.col("size")).over(W.partitionBy("doc_id", "text", "pattern").orderBy("nth"))
    # A named version goes before none.
    version = F.col("version")
    named = F.when(version == "", F.col("label")).otherwise(F.concat_ws("-", "label", F.when(version.endswith("clause"), F.translate(version, " ", "-")).otherwise(F.translate(version, " ", "."))))
    rank = F.col("priority") + F.when(version == "", 0).otherwise(1)
    found = matched.withColumn("b", end).select("doc_id", named.alias("label"), "sure", rank.alias("priority"), (F.col("b") - F.col("size")).alias("a"), "b")
    # A detection lies within another if one that starts no later ends no earlier.
    upto = W.partitionBy("doc_id").orderBy("a").rangeBetween(W.unboundedPreceding, 0)
    same = W.partitionBy("doc_id", "priority")
    reach = {f"over{p}": F.max(F.when(F.col("priority") > p, F.col("b"))).over(upto) for p in (1, 2)}
    reach |= {"earlier": F.max("b").over(same.orderBy("a").rangeBetween(W.unboundedPreceding, -1)), "longest": F.max("b").over(W.partitionBy("doc_id", "priority", "a"))}
    higher = F.when(F.col("priority") == 1, F.col("over1")).when(F.col("priority") == 2, F.col("over2"))
    within = F.coalesce(higher >= F.col("b"), F.lit(False)) | F.coalesce(F.col("earlier") >= F.col("b"), F.lit(False)) | (F.col("longest") > F.col("b"))
    left = found.withColumns(reach).where(~within).groupBy("doc_id").agg(F.collect_set("label").alias("found"), F.max("sure").alias("sure"))
    joined = plain.join(left, "doc_id", "left")
    text_of = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    more = F.coalesce("found", F.array().cast("array<string>"))
    sure = F.coalesce("sure", F.lit(0.0))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", text_of("base").alias("base_labels"),
        text_of(F.concat("base", more)).alias("labels"), F.greatest(sure, F.when(F.col("n_base") > 0, 0.5).otherwise(0.0)).cast("double").alias("score"),
    )
