"""Activity classification: outline flattening, tourism taxonomy tagging and dimension checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from observa import domain
from observa.functions import normalize_code, pad_code, sentence_case
from observa.operators.relational import bounded_broadcast, first_per_key

HIERARCHY_LEVELS = ("secao", "divisao", "grupo", "classe")


def subclass_listings(outline: DataFrame) -> DataFrame:
    """Every subclass row of the outline with the section, division, group and class above it.

    The outline holds one level per row, in ``row_no`` order. Each level's code and name are
    carried down to the rows below until the next row of that level (a forward fill), so a
    subclass takes the nearest level rows above it. The outline is a fixed-size classification, so one
    ordered window over it is cheap.
    """
    w = Window.orderBy("row_no").rowsBetween(Window.unboundedPreceding, 0)
    cols = []
    for level in HIERARCHY_LEVELS:
        # Carry (code, name) of the last row that set this level; the name may be null.
        setter = F.when(F.col(level).isNotNull(), F.struct(F.col(level).alias("c"), F.col("denominacao").alias("n")))
        cols.append(F.last(setter, ignorenulls=True).over(w).alias("_" + level))
    filled = outline.select("row_no", "subclasse", "denominacao", *cols).filter(F.col("subclasse").isNotNull())
    out = ["row_no", normalize_code("subclasse").alias("codigo"), sentence_case("denominacao").alias("denominacao")]
    for level in HIERARCHY_LEVELS:
        out.append(F.col(f"_{level}.c").alias(level))
        out.append(sentence_case(F.col(f"_{level}.n")).alias(f"{level}_nome"))
    return filled.select(*out)


def activity_hierarchy(outline: DataFrame) -> DataFrame:
    """One row per subclass code with the levels above it; a code listed twice keeps its first row."""
    return first_per_key(subclass_listings(outline), ["codigo"], ["row_no"]).drop("row_no")


def tourism_lookup(taxonomy: DataFrame) -> DataFrame:
    """Taxonomy code -> activity; a code under several activities takes the smallest one."""
    return (
        taxonomy.filter(F.col("codigo_cnae").isNotNull())
        .groupBy("codigo_cnae")
        .agg(F.min("atividade").alias("atividade"))
    )


def with_tourism_activity(df: DataFrame, code_col: str, taxonomy: DataFrame, out: str = "atividade") -> DataFrame:
    """Add the tourism activity of an activity code at the code's own width.

    The code padded to 7 characters is matched against 7-digit subclass entries first, then its
    first 5 characters against 5-digit class entries. No other prefix is tried, so subclasses
    the taxonomy does not list stay untagged. Both lookups are broadcast hash joins.
    """
    lookup = bounded_broadcast(tourism_lookup(taxonomy))
    code7 = pad_code(F.col(code_col), 7)
    d7 = lookup.select(F.col("codigo_cnae").alias("_k7"), F.col("atividade").alias("_a7"))
    d5 = lookup.select(F.col("codigo_cnae").alias("_k5"), F.col("atividade").alias("_a5"))
    return (
        df.withColumn("_c7", code7)
        .join(d7, F.col("_c7") == F.col("_k7"), "left")
        .join(d5, F.substring(F.col("_c7"), 1, 5) == F.col("_k5"), "left")
        .withColumn(out, F.coalesce("_a7", "_a5"))
        .drop("_c7", "_k7", "_a7", "_k5", "_a5")
    )


def tag_activity(movements: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each activity code found in the movements with its tourism activity and line count.

    Lines are counted per code first (map-side combined), so the taxonomy lookup runs over the
    distinct codes only.
    """
    codes = (
        movements.filter(F.col("subclasse").isNotNull())
        .groupBy("subclasse")
        .agg(F.count(F.lit(1)).alias("linhas"))
    )
    tagged = with_tourism_activity(codes, "subclasse", taxonomy)
    return tagged.select(
        "subclasse",
        pad_code("subclasse", 7).alias("codigo7"),
        "atividade",
        F.col("atividade").isNotNull().alias("turismo"),
        "linhas",
    )


def _key_problems(df: DataFrame, key: str, value) -> DataFrame:
    v = value.cast("string")
    counted = df.select(v.alias("valor")).groupBy("valor").agg(F.count(F.lit(1)).alias("linhas"))
    return counted.filter(F.col("valor").isNull() | (F.col("linhas") >= 2)).select(
        F.lit(key).alias("chave"),
        "valor",
        F.when(F.col("valor").isNull(), F.lit("nulo")).otherwise(F.lit("repetido")).alias("problema"),
        "linhas",
    )


def dimension_key_check(
    municipalities: DataFrame,
    occupations: DataFrame,
    movement_types: DataFrame,
    taxonomy: DataFrame,
    outline: DataFrame,
) -> DataFrame:
    """Null and repeated join keys of the lookup tables, one row per key and offending value.

    A repeated key fans out fact rows in a left join and a null key silently matches nothing, so
    loads that depend on a key check this report first (see ``require_unique_keys``).
    """
    parts = [
        _key_problems(municipalities, "municipalities.cdibge6d", F.col("cdibge6d")),
        _key_problems(municipalities, "municipalities.codibge", F.col("codibge")),
        _key_problems(
            municipalities.filter(F.col("uf") == domain.HOME_STATE_CODE), "municipalities.nome_mun", F.col("nome_mun")
        ),
        _key_problems(occupations, "occupations.codigo", F.col("codigo")),
        _key_problems(movement_types, "movement_types.codigo", F.col("codigo")),
        _key_problems(taxonomy, "tourism_activities.codigo_cnae", F.col("codigo_cnae")),
        _key_problems(
            outline.filter(F.col("subclasse").isNotNull()), "activity_outline.subclasse", normalize_code("subclasse")
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class RepeatedKeyError(ValueError):
    """A lookup key used for matching repeats and fan-out was not allowed."""


def require_unique_keys(report: DataFrame, keys: list[str], allow_fan_out: bool = False) -> None:
    """Stop a dependent load when one of ``keys`` repeats, unless fan-out is allowed.

    Only the few offending keys of the (small) report are fetched.
    """
    if allow_fan_out:
        return
    bad = report.filter((F.col("problema") == "repetido") & F.col("chave").isin(keys)).limit(20).collect()
    if bad:
        listed = ", ".join(f"{r.chave}={r.valor} ({r.linhas} rows)" for r in bad)
        raise RepeatedKeyError(f"repeated lookup keys: {listed}")
