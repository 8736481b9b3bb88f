"""Personal data in texts: fixed forms, and identifiers found through the words before them.

Fixed forms (e-mail and IP addresses, card and phone numbers) are matched by pattern and checked.
They also serve as seeds: the two words before a seed make a lexical pattern. Patterns and the
identifiers that follow them form a graph, scored in turns: a pattern is as good as the mean of its
instances, an instance as good as the best other pattern it follows, so that no pattern confirms itself. Patterns that stay good, with enough different
seeds behind them, mark the other identifiers that follow them. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from observa.session import ensure_checkpoint_dir
from observa.sources.tables import read_table

# Every search starts where the last match ended (\G) and takes the gap first, so a text is read
# once and the gaps give the positions. Possessive repeats never go back over a long run.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: The two words that end just ahead of a span, and how many characters they and the one before can take.
CONTEXT = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{1,40}[\x20\x09-\x0D][^\x20\x09-\x0D]{1,40}[\x20\x09-\x0D]\z"
CONTEXT_LENGTH = 83
#: At the start of a word: a phone or long number, or six characters or more with four digits.
IDENTIFIER = (
    r"(?<=[\x20\x09-\x0D])(?:\+[0-9][\x20().0-9-]+[0-9]|[0-9](?:[\x20-]?[0-9]){7,30}+"
    r"|(?=(?:[A-Za-z+._/-]{0,20}[0-9]){4})[A-Za-z0-9][A-Za-z0-9._/-]{4,62}[A-Za-z0-9])(?![A-Za-z0-9@])"
)
SPANS = "array<struct<start:int,end:int,found:string,context:string>>"
MIN_SEEDS = 5
MIN_CONFIDENCE = 0.8
TURNS = 3


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(text: Column) -> Column:
    digits = F.reverse(_digits(text))
    doubled = F.transform(
        F.split(digits, "(?!^)(?!$)"), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int"))
    )
    return F.length(digits).between(13, 19) & (F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0)


CHECKS = {
    "email": lambda found: F.lit(True),
    "ip": lambda found: F.forall(F.split(found, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))).between(0, 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255)),
    "card": _luhn,
    "phone": lambda found: F.length(_digits(found)).between(9, 15),
}


def find_spans(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``array<struct<start, end, found, context>>``.

    Positions are code points. ``context`` holds the two words just ahead of the span, which may
    belong to the match before; it is empty where the span does not follow two words.
    """
    groups = {name: F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)({pattern})"), F.lit(k)) for k, name in ((1, "gap"), (2, "found"))}
    pairs = F.arrays_zip(*[group.alias(name) for name, group in groups.items()])
    empty = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), F.expr(f"cast(array() as {SPANS})").alias("spans"))

    def last(*parts: Column) -> Column:
        return F.right(F.concat(*parts), F.lit(CONTEXT_LENGTH))

    def step(acc, pair):
        start = acc.at + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        context = F.regexp_extract(last(acc.tail, pair["gap"]), CONTEXT, 0)
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"), context.alias("context"))
        tail = last(acc.tail, pair["gap"], pair["found"])
        return F.struct(end.alias("at"), tail.alias("tail"), F.concat(acc.spans, F.array(span)).alias("spans"))

    return F.aggregate(pairs, empty, step, lambda acc: acc.spans)


def fixed_forms(docs: DataFrame) -> DataFrame:
    """``docs`` with one array column of checked spans per kind; a null text has none."""
    text = F.coalesce("text", F.lit(""))
    # A cheap test first: most texts hold no match at all.
    needs = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "card": text.rlike("[0-9][\\x20-]?[0-9]"), "phone": text.rlike(r"\+[0-9]")}
    none = F.expr(f"cast(array() as {SPANS})")

    def checked(kind: str) -> Column:
        spans = F.when(needs[kind], find_spans(text, PATTERNS[kind])).otherwise(none)
        return F.filter(spans, lambda span: CHECKS[kind](span.found))

    return docs.withColumns({kind: checked(kind) for kind in PATTERNS})


def score_patterns(uses: DataFrame) -> DataFrame:
    """``pattern, confidence`` from ``pattern, found, seed`` rows, scored in ``TURNS`` turns."""
    edges = uses.groupBy("pattern", "found").agg(F.max(F.col("seed").cast("int")).alias("seed")).checkpoint()
    scored = edges.withColumn("score", F.col("seed").cast("double"))
    for _ in range(TURNS):
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.sum("seed").alias("seeds"))
        patterns = patterns.where(F.col("seeds") >= MIN_SEEDS).select("pattern", "confidence")
        rated = edges.join(patterns, "pattern")
        best = rated.groupBy("found").agg(F.max(F.struct("confidence", "pattern")).alias("best"))
        second = rated.join(best, "found").where("pattern <> best.pattern").groupBy("found").agg(F.max("confidence").alias("second"))
        others = F.when(F.col("best.pattern") == F.col("pattern"), F.col("second")).otherwise(F.col("best.confidence"))
        scored = edges.join(best, "found", "left").join(second, "found", "left").select(
            "pattern", "found", "seed", F.greatest(F.col("seed").cast("double"), F.coalesce(others, F.lit(0.0))).alias("score")
        )
    return patterns


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``email``, ``ip``, ``card``, ``phone`` and ``identifier`` arrays of spans.

    Identifiers never overlap a fixed form. Equal texts get equal results; null texts get none.
    Columns of ``docs`` with these names are replaced, all others stay.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = "text_key"
    while key in map(str.lower, docs.columns):
        key += "_"
    found = fixed_forms(docs).withColumn(key, F.sha2(F.coalesce("text", F.lit("")), 256))
    fixed = F.concat(*PATTERNS)
    others = F.filter(find_spans(F.col("text"), IDENTIFIER), lambda c: ~F.exists(fixed, lambda s: (s.start < c.end) & (s.end > c.start)))

    def marked(spans: Column, seed: bool) -> Column:
        return F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(seed).alias("seed")))

    # Numbers and addresses among the two words differ from text to text, so only their kind counts.
    words = F.regexp_replace(F.regexp_replace("use.span.context", r"[^\x20\x09-\x0D]+@[^\x20\x09-\x0D]+", "@"), "[0-9]+", "0")
    uses = (
        found.where(F.col("text").rlike("[0-9@]"))
        .select(F.col(key).alias("text_key"), F.explode(F.concat(marked(fixed, True), marked(others, False))).alias("use"))
        .where("use.span.context <> ''")
        .select(
            "text_key",
            "use.span",
            "use.span.found",
            F.lower(F.regexp_replace(words, r"[\x20\x09-\x0D]", " ")).alias("pattern"),
            "use.seed",
        )
        .distinct()
        .checkpoint()
    )
    good = score_patterns(uses).where(F.col("confidence") >= MIN_CONFIDENCE)
    learned = uses.where(~F.col("seed")).join(good, "pattern").groupBy(F.col("text_key").alias(key)).agg(F.sort_array(F.collect_set("span")).alias("identifier"))
    return (
        found.drop("identifier").join(learned, key, "left")
        .withColumn("identifier", F.coalesce("identifier", F.expr(f"cast(array() as {SPANS})")))
        .drop(key)
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in angle brackets.

    Of overlapping spans the first is named and the rest of their characters go with it.
    """
    kinds = [*PATTERNS, "identifier"]
    kept = [c for c in docs.columns if c not in kinds]
    found = find_personal_data(docs.select(*kept, *[F.col(c).alias(f"{c}_given") for c in docs.columns if c in kinds]))

    def named(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), F.lit(kind).alias("kind")))

    spans = F.array_sort(F.concat(*map(named, kinds)))
    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc, s):
        name = F.when(s.start >= acc.at, F.concat(F.substring(F.col("text"), acc.at + 1, s.start - acc.at), F.lit("<"), s.kind, F.lit(">"))).otherwise("")
        return F.struct(F.greatest(acc.at, s.end).alias("at"), F.concat(acc.out, name).alias("out"))

    cleaned = F.aggregate(spans, first, step, lambda acc: F.concat(acc.out, F.substring(F.col("text"), acc.at + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size(spans) > 0, cleaned).otherwise(F.col("text"))).select(
        *[F.col(f"{c}_given").alias(c) if c in kinds else c for c in docs.columns]
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def positions(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s.start.cast("string"), s.end.cast("string")))

    def written(*kinds: str) -> Column:
        return F.concat_ws(",", *map(positions, kinds))

    return found.select(
        "doc_id",
        *[F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS],
        F.sha2(written(*PATTERNS), 256).alias("base_sha256"),
        written(*PATTERNS, "identifier").alias("spans"),
    )
