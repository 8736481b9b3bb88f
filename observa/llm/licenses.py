"""Licences named or granted in texts, recognised by their standard sentences.

A text is normalised as a whole (lower case, points inside numbers kept, all other marks and line
ends as single spaces), so that wrapped, indented and commented licence texts read like plain ones.
The known sentences are then found in it wherever they stand. A document's identifiers, in order, are
matched against licence rules: a rule holds when its identifiers occur in its order. Only DataFrame
functions are used.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from observa.sources.tables import read_table

#: Identifier of a licence sentence, and the words of its normalised form that do not vary.
SENTENCES = {
    "apache-title": "apache license version 2.0 january 2004",
    "apache-notice": "licensed under the apache license version 2.0",
    "apache-use": "you may not use this file except in compliance with the license",
    "mit-notice": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "gpl2-notice": "this work is licensed under the gnu general public license version 2",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-names": "be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by": "licensed under cc by 4.0",
    "cc-by-sa": "licensed under cc by sa 4.0",
    "cc-by-nc": "licensed under cc by nc 4.0",
}
#: Ordered rules: the licence and the sentence identifiers that must occur in this order.
RULES = (
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-title",)),
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-grant", "mit-condition")),
    ("GPL-2.0", ("gpl2-notice",)),
    ("GPL-3.0", ("gpl3-notice",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
)


def sentence_ids(text: Column) -> Column:
    """Identifiers of the licence sentences in a text, in order."""
    known = F.create_map(*[F.lit(x) for x in chain.from_iterable((s, i) for i, s in SENTENCES.items())])
    normal = F.regexp_replace(F.lower(text), r"(?:[^a-z0-9.]|\.(?![0-9])|(?<![0-9])\.)++", " ")
    # Whole words only, so that version 2 is not found in version 2.1.
    sentences = "|".join(s.replace(".", r"\.") for s in SENTENCES.values())
    found = F.regexp_extract_all(normal, F.lit(rf"(?<![^ ])({sentences})(?![^ ])"), F.lit(1))
    return F.transform(found, lambda s: F.try_element_at(known, s))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers in order) and ``licenses`` (distinct names).

    Of the two BSD licences only the first rule that holds counts. Texts that are null, empty or
    without licence sentences get empty arrays. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    likely = text.rlike("(?i)licen[sc]e|permission|redistribution|copyright")
    none = F.expr("cast(array() as array<string>)")
    found = docs.withColumn("license_sentences", F.when(likely, sentence_ids(text)).otherwise(none))
    line = F.concat(F.lit(" "), F.array_join("license_sentences", "  "), F.lit(" "))
    names = [F.when(line.rlike(".*".join(f" {i} " for i in ids)), F.lit(name)) for name, ids in RULES]
    names[7] = F.when(names[6].isNull(), names[7])
    return found.withColumn("licenses", F.array_distinct(F.array_compact(F.array(*names))))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences found in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "license_sentences", "licenses")
