"""Employment movements: the signed ledger, the dashboard fact and its balances.

A movement file delivers one hiring or dismissal per line. On-time (MOV) and late (FOR) files
declare movements; exclusion (EXC) files repeat an earlier line to retract it. The ledger keeps
every line once and reverses the sign of exclusions, so summing the sign nets retractions out
and nothing is ever deleted.

Scale notes: the ledger costs one shuffle on (source_file, line_no) to drop lines delivered
twice. Every balance is then a hash aggregation with map-side partial aggregation, so a hot
municipality only adds rows to partial buffers. Lookups against the fixed dimensions are
broadcast hash joins behind a size check, and run after pre-aggregation wherever the result
allows it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from observa import domain
from observa.functions import (
    band,
    decimal_comma,
    decode,
    file_month,
    is_movement_file,
    month_date,
    movement_class,
    movement_tag,
    movement_weight,
    pad_code,
    reverse_sign,
    whole_number,
    year_of_month,
)
from observa.operators.relational import bounded_broadcast, join_null_safe, smallest_per_key, tasks_for, top_n
from observa.plans.classification import subclass_listings

# The coded movement attributes: every input column except the file and line.
MOVEMENT_DATA_COLUMNS = (
    "competenciamov", "uf", "municipio", "subclasse", "saldomovimentacao", "categoria",
    "cbo2002ocupacao", "graudeinstrucao", "idade", "horascontratuais", "racacor", "sexo",
    "tipoestabelecimento", "tipomovimentacao", "tipodedeficiencia", "indtrabintermitente",
    "indtrabparcial", "salario", "indicadoraprendiz", "tamestabjan", "origemdainformacao",
    "indicadordeforadoprazo",
)
LEDGER_COLUMNS = ("source_file", "line_no", "tipo", *MOVEMENT_DATA_COLUMNS)

_EXC = domain.TAG_EXCLUSION


def tagged_lines(movements: DataFrame) -> DataFrame:
    """Movement lines with their file tag, lock files and untagged files left out, each
    (source_file, line_no) once, signs as declared.

    Copies are dropped by sorting. Rows are dealt out first, so that a task sorts its share of them and not
    a whole input split, which can hold many millions of lines. The number of tasks grows with the lines.
    """
    return (
        movements.filter(is_movement_file("source_file"))
        .withColumn("tipo", movement_tag("source_file"))
        .repartition(tasks_for(movements), "source_file", "line_no")
        .dropDuplicates(["source_file", "line_no"])
    )


def exclusion_matches(movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Exclusion lines, and the on-time and late lines that equal one of them in every data column.

    Both have ``source_file, line_no, competenciamov`` and ``content``, a 128-bit digest of the data columns with the
    declared sign and nulls equal to nulls. Only digests are shuffled, not the columns themselves.
    """
    # The hash passes over nulls, so their places are hashed as well.
    values = [*MOVEMENT_DATA_COLUMNS, *map(F.isnull, MOVEMENT_DATA_COLUMNS)]
    content = F.struct(F.xxhash64(F.lit(1), *values), F.xxhash64(F.lit(2), *values))
    files = movements.filter(is_movement_file("source_file"))
    excludes = movement_tag("source_file") == _EXC
    columns = ["source_file", "line_no", "competenciamov", content.alias("content")]
    excluded = files.where(excludes).select(*columns).repartition("source_file", "line_no").dropDuplicates(["source_file", "line_no"])
    equal = files.where(~excludes).select(*columns).join(excluded.select("content").distinct(), "content", "left_semi")
    return excluded, equal.dropDuplicates(["source_file", "line_no"])


def labor_ledger(movements: DataFrame) -> DataFrame:
    """The signed ledger: one row per distinct line, with exclusion signs reversed.

    On EXC lines 1 and -1 swap and any other sign becomes null; MOV and FOR lines keep theirs.
    """
    lines = tagged_lines(movements)
    return lines.withColumn(
        "saldomovimentacao", reverse_sign("saldomovimentacao", F.col("tipo") == _EXC)
    ).select(*LEDGER_COLUMNS)


def dealt_by_month(ledger: DataFrame) -> DataFrame:
    """The ledger dealt to tasks in month order and in even shares, for results that are stored by month.

    A task sorts its rows to write them by month, so its share must not grow with the ledger.
    """
    return ledger.repartitionByRange(tasks_for(ledger), "competenciamov", "source_file", "line_no")


def balance_revisions(ledger: DataFrame) -> DataFrame:
    """Balance per state and month as known after each file month, and its change since the first.

    The file month is the ``yyyyMM`` right after the tag in the file name; lines without one are left
    out. Null signs count as 0.
    """
    by_file = (
        ledger.withColumn("arquivo", file_month("source_file")).where(F.col("arquivo").isNotNull())
        .groupBy("uf", "competenciamov", "arquivo")
        .agg(F.count("*").alias("linhas"), F.coalesce(F.sum("saldomovimentacao"), F.lit(0)).cast("long").alias("saldo_arquivo"))
    )
    so_far = Window.partitionBy("uf", "competenciamov").orderBy("arquivo").rowsBetween(Window.unboundedPreceding, 0)
    published = by_file.withColumn("saldo_publicado", F.sum("saldo_arquivo").over(so_far))
    return published.withColumn("revisao", F.col("saldo_publicado") - F.first("saldo_arquivo").over(so_far))


def ledger_snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Values that changed in a ledger line from one dated delivery of the movements to the next.

    ``snapshots`` has the delivery date ``data_carga`` beside the movement columns. Each date is compared
    with the one before it; lines that only one of the two holds are left out. Rows are dealt by line once
    for the copies and the comparison, and only lines that differ are taken apart by column.
    """
    dates = snapshots.select("data_carga").distinct()
    # One row per delivery, so a single window is small.
    dates = dates.withColumn("data_anterior", F.lag("data_carga").over(Window.orderBy("data_carga")))
    lines = snapshots.where(is_movement_file("source_file")).repartition(tasks_for(snapshots), "source_file", "line_no").dropDuplicates(["data_carga", "source_file", "line_no"])
    signed = lines.withColumn("saldomovimentacao", reverse_sign("saldomovimentacao", movement_tag("source_file") == _EXC))
    versions = Window.partitionBy("source_file", "line_no").orderBy("data_carga")
    values = F.struct(*MOVEMENT_DATA_COLUMNS)
    compared = signed.select("data_carga", "source_file", "line_no", values.alias("now"), F.lag("data_carga").over(versions).alias("seen"), F.lag(values).over(versions).alias("before"))
    changed = compared.where(F.col("seen").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))).join(dates, "data_carga").where("seen = data_anterior")
    columns = F.array(*[
        F.struct(F.lit(c).alias("coluna"), F.col("before")[c].cast("string").alias("valor_anterior"), F.col("now")[c].cast("string").alias("valor_atual"))
        for c in MOVEMENT_DATA_COLUMNS
    ])
    differing = F.filter(columns, lambda c: ~c["valor_anterior"].eqNullSafe(c["valor_atual"]))
    return changed.select("data_carga", "data_anterior", "source_file", "line_no", F.inline(differing))


def net_movements(movements: DataFrame) -> DataFrame:
    """Ledger lines of on-time and late files that no exclusion cancels.

    An exclusion cancels one line that equals it in every data column; of several equal lines the
    first by file and line go. Only lines that some exclusion equals are numbered, and whole lines are
    dealt out once, as the cancelled ones are taken out by file and line.
    """
    excluded, equal = exclusion_matches(movements)
    cancels = excluded.groupBy("content").agg(F.count("*").alias("cancels"))
    order = Window.partitionBy("content").orderBy("source_file", "line_no")
    cancelled = equal.withColumn("place", F.row_number().over(order)).join(cancels, "content").where("place <= cancels")
    declared = movements.where(movement_tag("source_file") != _EXC)
    return tagged_lines(declared).join(cancelled.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti").select(*LEDGER_COLUMNS)


def home_state_ledger(movements: DataFrame, state: int = domain.HOME_STATE_CODE,
                      letters: str = domain.HOME_STATE_LETTERS) -> DataFrame:
    """Ledger lines of one state with its letter code. The state filter runs before the
    deduplication (copies are identical), so it reaches the Parquet scan."""
    ledger = labor_ledger(movements.filter(F.col("uf") == state))
    return ledger.select(
        "source_file", "line_no", "tipo", F.lit(letters).alias("sigla"), "competenciamov", "municipio",
        "saldomovimentacao",
    )


# ---------------------------------------------------------------------------------------------
# The dashboard fact: bands, labels and lookups per ledger line.


def fact_bands(ledger: DataFrame) -> DataFrame:
    """Movement class, age band, hours band, parsed pay and month date per ledger line."""
    hours = decimal_comma("horascontratuais", "double")
    return ledger.select(
        "source_file",
        "line_no",
        "tipo",
        "saldomovimentacao",
        movement_class("tipomovimentacao").alias("movimentacao"),
        band(whole_number("idade"), domain.AGE_BANDS).alias("faixa_idade"),
        band(hours, domain.HOURS_BANDS).alias("faixa_horas"),
        hours.alias("horas"),
        decimal_comma("salario", "decimal(18,2)").alias("salario"),
        F.col("competenciamov").alias("competencia"),
        month_date("competenciamov").alias("data"),
        F.lit(1).alias("vinculos"),
    )


def fact_flags(ledger: DataFrame) -> DataFrame:
    """Sex, yes/no flags and information origin as display labels."""
    return ledger.select(
        "source_file",
        "line_no",
        decode("sexo", domain.SEX_LABELS).alias("sexo_rotulo"),
        decode("indtrabintermitente", domain.YES_NO_UNKNOWN_LABELS).alias("intermitente"),
        decode("indtrabparcial", domain.YES_NO_UNKNOWN_LABELS).alias("parcial"),
        decode("indicadoraprendiz", domain.YES_NO_UNKNOWN_LABELS).alias("aprendiz"),
        decode("indicadordeforadoprazo", domain.YES_NO_LABELS).alias("fora_do_prazo"),
        decode("origemdainformacao", domain.ORIGIN_LABELS).alias("origem"),
    )


def fact_labels(ledger: DataFrame) -> DataFrame:
    """Every coded attribute replaced by its display label (unknown codes give null)."""
    return ledger.select("source_file", "line_no", *[e.alias(n) for n, e in label_columns().items()])


def outline_sections(outline: DataFrame) -> DataFrame:
    """Every outline subclass listing (code without punctuation) with the section above it and its name."""
    return subclass_listings(outline).select(F.col("codigo").alias("_code"), "secao", "secao_nome")


def fact_lookups(
    ledger: DataFrame,
    movement_types: DataFrame,
    occupations: DataFrame,
    municipalities: DataFrame,
    outline: DataFrame,
) -> DataFrame:
    """Movement type, occupation, municipality and activity section of each ledger line.

    Plain left joins: a code listed twice in a dimension yields two rows and null keys match
    nothing. All four dimensions are fixed-size and broadcast behind a size check.
    """
    types = bounded_broadcast(movement_types.select(F.col("codigo").alias("_t"), F.col("descricao").alias("tipo_descricao")))
    occ = bounded_broadcast(occupations.select(F.col("codigo").alias("_o"), F.col("titulo").alias("cbo")))
    mun = bounded_broadcast(municipalities.select(F.col("cdibge6d").alias("_m"), F.col("nome_mun").alias("nome_municipio")))
    sec = bounded_broadcast(outline_sections(outline))
    return (
        ledger.select("source_file", "line_no", "tipomovimentacao", "cbo2002ocupacao", "municipio", "subclasse")
        .join(types, F.col("tipomovimentacao") == F.col("_t"), "left")
        .join(occ, F.col("cbo2002ocupacao") == F.col("_o"), "left")
        .join(mun, F.col("municipio") == F.col("_m"), "left")
        .join(sec, pad_code("subclasse", 7) == F.col("_code"), "left")
        .select("source_file", "line_no", "tipo_descricao", "cbo", "nome_municipio", "subclasse", "secao", "secao_nome")
    )


def labor_fact(
    ledger: DataFrame,
    movement_types: DataFrame,
    occupations: DataFrame,
    municipalities: DataFrame,
    outline: DataFrame,
) -> DataFrame:
    """The full dashboard fact: each coded attribute replaced by its display label, with the
    bands, parsed numbers and lookups the dashboard filters on.

    Labels and bands are projections of the ledger and the lookups are broadcast joins, so the
    fact runs in the stage after the ledger's deduplication with no further shuffle.
    """
    hours = decimal_comma("horascontratuais", "double")
    base = ledger.select(
        "source_file",
        "line_no",
        "tipo",
        "competenciamov",
        month_date("competenciamov").alias("data"),
        "uf",
        "municipio",
        "subclasse",
        "cbo2002ocupacao",
        "tipomovimentacao",
        movement_class("tipomovimentacao").alias("movimentacao"),
        "saldomovimentacao",
        F.lit(1).alias("vinculos"),
        "idade",
        band(whole_number("idade"), domain.AGE_BANDS).alias("faixa_idade"),
        hours.alias("horas"),
        band(hours, domain.HOURS_BANDS).alias("faixa_horas"),
        decimal_comma("salario", "decimal(18,2)").alias("salario"),
        *[expr.alias(name) for name, expr in label_columns().items()],
    )
    types = bounded_broadcast(
        movement_types.select(F.col("codigo").alias("_t"), F.col("descricao").alias("tipo_descricao"))
    )
    occ = bounded_broadcast(occupations.select(F.col("codigo").alias("_o"), F.col("titulo").alias("cbo")))
    mun = bounded_broadcast(
        municipalities.select(
            F.col("cdibge6d").alias("_m"), F.col("nome_mun").alias("nome_municipio"), "regiao_turistica"
        )
    )
    sec = bounded_broadcast(outline_sections(outline))
    return (
        base.join(types, F.col("tipomovimentacao") == F.col("_t"), "left")
        .join(occ, F.col("cbo2002ocupacao") == F.col("_o"), "left")
        .join(mun, F.col("municipio") == F.col("_m"), "left")
        .join(sec, pad_code("subclasse", 7) == F.col("_code"), "left")
        .drop("_t", "_o", "_m", "_code")
    )


def label_columns() -> dict[str, Column]:
    """Display-label column of each coded attribute, by output name."""
    return {
        "sexo": decode("sexo", domain.SEX_LABELS),
        "raca_cor": decode("racacor", domain.RACE_LABELS),
        "escolaridade": decode("graudeinstrucao", domain.SCHOOLING_LABELS),
        "categoria": decode("categoria", domain.CATEGORY_LABELS),
        "tipo_estabelecimento": decode("tipoestabelecimento", domain.ESTABLISHMENT_TYPE_LABELS),
        "tipo_deficiencia": decode("tipodedeficiencia", domain.DISABILITY_LABELS),
        "faixa_emprego_inicio_janeiro": decode("tamestabjan", domain.SIZE_BAND_LABELS),
        "intermitente": decode("indtrabintermitente", domain.YES_NO_UNKNOWN_LABELS),
        "parcial": decode("indtrabparcial", domain.YES_NO_UNKNOWN_LABELS),
        "aprendiz": decode("indicadoraprendiz", domain.YES_NO_UNKNOWN_LABELS),
        "origem": decode("origemdainformacao", domain.ORIGIN_LABELS),
        "fora_do_prazo": decode("indicadordeforadoprazo", domain.YES_NO_LABELS),
    }


# ---------------------------------------------------------------------------------------------
# Balances. Admissions and dismissals weight each line -1 on exclusions and +1 otherwise; the
# balance sums the ledger sign, so an exclusion and the movement it repeats net to zero.


def _weight() -> Column:
    return movement_weight("tipo")


def balance_measures() -> list[Column]:
    """admissoes, desligamentos and saldo as aggregate expressions over ledger lines."""
    w = _weight()
    return [
        F.sum(F.when(F.col("tipomovimentacao").isin(*domain.ADMISSION_CODES), w).otherwise(0))
        .cast("long")
        .alias("admissoes"),
        F.sum(F.when(F.col("tipomovimentacao").isin(*domain.DISMISSAL_CODES), w).otherwise(0))
        .cast("long")
        .alias("desligamentos"),
        F.coalesce(F.sum("saldomovimentacao"), F.lit(0)).cast("long").alias("saldo"),
    ]


def _partial_balance(ledger: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Balance components per keys, to be combined after a lookup (sums of sums are exact)."""
    return ledger.groupBy(*keys).agg(*balance_measures())


def _combine(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.sum("admissoes").cast("long").alias("admissoes"),
        F.sum("desligamentos").cast("long").alias("desligamentos"),
        F.sum("saldo").cast("long").alias("saldo"),
    )


def municipality_names(municipalities: DataFrame) -> DataFrame:
    """cdibge6d -> smallest municipality name, one row per code."""
    return smallest_per_key(municipalities, "cdibge6d", "nome_mun", "nome_municipio")


def net_balance_by_month_municipality(ledger: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Admissions, dismissals, balance and line count per month and municipality code."""
    agg = ledger.groupBy("competenciamov", "municipio").agg(
        *balance_measures(), F.count(F.lit(1)).alias("linhas")
    )
    names = bounded_broadcast(municipality_names(municipalities))
    return agg.join(names, agg.municipio == names.cdibge6d, "left").select(
        "competenciamov", "municipio", "nome_municipio", "admissoes", "desligamentos", "saldo", "linhas"
    )


def region_pairs(municipalities: DataFrame) -> DataFrame:
    """Distinct (municipality code, tourist region) pairs; a code may sit in two regions."""
    return (
        municipalities.filter(F.col("cdibge6d").isNotNull() & F.col("regiao_turistica").isNotNull())
        .select("cdibge6d", "regiao_turistica")
        .distinct()
    )


def net_balance_by_region_month(ledger: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Balance per tourist region and month. Lines are first summed per month and municipality,
    so the region lookup joins the small aggregate rather than the ledger."""
    per_mun = _partial_balance(ledger, ["competenciamov", "municipio"])
    pairs = bounded_broadcast(region_pairs(municipalities))
    joined = per_mun.join(pairs, per_mun.municipio == pairs.cdibge6d, "inner")
    return _combine(joined, ["regiao_turistica", "competenciamov"]).select(
        "regiao_turistica", "competenciamov", "admissoes", "desligamentos", "saldo"
    )


def _per_activity(ledger: DataFrame, taxonomy: DataFrame, keys: Sequence[str]) -> DataFrame:
    from observa.plans.classification import with_tourism_activity

    per_code = _partial_balance(ledger, [*keys, "subclasse"])
    return with_tourism_activity(per_code, "subclasse", taxonomy).filter(F.col("atividade").isNotNull())


def tourism_jobs_by_activity_month(ledger: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Tourism admissions, dismissals and balance per tourism activity and month, all states."""
    tagged = _per_activity(ledger, taxonomy, ["competenciamov"])
    return _combine(tagged, ["atividade", "competenciamov"]).select(
        "atividade", "competenciamov", "admissoes", "desligamentos", "saldo"
    )


def tourism_jobs_by_region_month(ledger: DataFrame, municipalities: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Tourism balance per tourist region, tourism activity and month in the home state."""
    tagged = _per_activity(ledger, taxonomy, ["competenciamov", "municipio"])
    pairs = bounded_broadcast(region_pairs(municipalities))
    joined = tagged.join(pairs, tagged.municipio == pairs.cdibge6d, "inner")
    return _combine(joined, ["regiao_turistica", "atividade", "competenciamov"]).select(
        "regiao_turistica", "atividade", "competenciamov", "admissoes", "desligamentos", "saldo"
    )


def balance_by_section_month(ledger: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Lines and balance per economic section and month; unclassified codes form a null section."""
    per_code = ledger.groupBy("competenciamov", "subclasse").agg(
        F.sum(_weight()).cast("long").alias("vinculos"),
        F.coalesce(F.sum("saldomovimentacao"), F.lit(0)).cast("long").alias("saldo"),
    )
    sections = bounded_broadcast(hierarchy.select(F.col("codigo").alias("_code"), "secao", "secao_nome"))
    joined = per_code.join(sections, pad_code("subclasse", 7) == F.col("_code"), "left")
    return joined.groupBy("secao", "competenciamov").agg(
        F.max("secao_nome").alias("secao_nome"),
        F.sum("vinculos").cast("long").alias("vinculos"),
        F.sum("saldo").cast("long").alias("saldo"),
    ).select("secao", "secao_nome", "competenciamov", "vinculos", "saldo")


def running_employment_balance(balance: DataFrame) -> DataFrame:
    """Cumulative balance per municipality in month order, from the monthly balance.

    The window runs over aggregated rows: one partition per municipality holds at most one row
    per month of data.
    """
    w = Window.partitionBy("municipio").orderBy("competenciamov").rowsBetween(Window.unboundedPreceding, 0)
    return balance.select(
        "municipio", "competenciamov", "saldo", F.sum("saldo").over(w).cast("long").alias("acumulado")
    )


def _month_index(month: Column) -> Column:
    return (F.floor(month / 100) * 12 + month % 100).cast("int")


def balance_month_over_month(balance: DataFrame) -> DataFrame:
    """Balance of the calendar month before and 12 months before, per municipality.

    A range frame on a month index picks exactly the row one (or twelve) calendar months back,
    so missing months give null instead of the previous present row.
    """
    idx = _month_index(F.col("competenciamov"))
    base = balance.select("municipio", "competenciamov", "saldo", idx.alias("_idx"))
    order = Window.partitionBy("municipio").orderBy("_idx")
    prev = F.max("saldo").over(order.rangeBetween(-1, -1))
    year = F.max("saldo").over(order.rangeBetween(-12, -12))
    return base.select(
        "municipio",
        "competenciamov",
        "saldo",
        prev.alias("anterior"),
        (F.col("saldo") - prev).alias("variacao"),
        year.alias("ano_anterior"),
    )


def top_municipalities_by_balance(balance: DataFrame, n: int = 20) -> DataFrame:
    """The n largest ('maior') and n smallest ('menor') balances per month, ties by code.

    Both rankings are computed in one pass over the monthly rows (one exchange by month, two
    sorts), and each row is then emitted once per side it ranks on.
    """
    known = balance.filter(F.col("municipio").isNotNull())
    by_month = Window.partitionBy("competenciamov")
    ranked = known.select(
        "competenciamov", "municipio", "nome_municipio", "saldo",
        F.row_number().over(by_month.orderBy(F.col("saldo").desc(), F.col("municipio"))).alias("_top"),
        F.row_number().over(by_month.orderBy(F.col("saldo").asc(), F.col("municipio"))).alias("_bottom"),
    ).filter((F.col("_top") <= n) | (F.col("_bottom") <= n))
    sides = F.array(
        F.struct(F.lit("maior").alias("lado"), F.col("_top").alias("posicao")),
        F.struct(F.lit("menor").alias("lado"), F.col("_bottom").alias("posicao")),
    )
    exploded = ranked.select("*", F.explode(sides).alias("_side")).filter(F.col("_side.posicao") <= n)
    return exploded.select(
        "competenciamov", F.col("_side.lado").alias("lado"), F.col("_side.posicao").alias("posicao"),
        "municipio", "nome_municipio", "saldo",
    )


def late_declarations_by_month(ledger: DataFrame) -> DataFrame:
    """On-time, late and exclusion lines per movement month, and how many months late the late
    lines were (file month minus movement month)."""
    fm = file_month("source_file")
    gap = _month_index(fm) - _month_index(F.col("competenciamov"))
    late = F.col("tipo") == domain.TAG_LATE
    return ledger.groupBy("competenciamov").agg(
        F.count(F.when(F.col("tipo") == domain.TAG_ON_TIME, 1)).alias("no_prazo"),
        F.count(F.when(late, 1)).alias("fora_do_prazo"),
        F.count(F.when(F.col("tipo") == _EXC, 1)).alias("exclusoes"),
        F.avg(F.when(late, gap)).cast("double").alias("atraso_medio"),
        F.max(F.when(late, gap)).cast("int").alias("atraso_maximo"),
    )


def excluded_movement_matches(movements: DataFrame) -> DataFrame:
    """Each exclusion line with the number of on-time or late lines it repeats exactly.

    Lines match when all 22 data columns are equal, nulls equal to nulls, on the declared sign.
    Only originals that equal some exclusion are counted.
    """
    excluded, equal = exclusion_matches(movements)
    originals = equal.groupBy("content").agg(F.count("*").alias("originais"))
    n = F.coalesce(F.col("originais"), F.lit(0)).cast("long")
    return excluded.join(originals, "content", "left").select("source_file", "line_no", "competenciamov", n.alias("originais"), (n >= 1).alias("casada"))


def repeated_lines(movements: DataFrame) -> DataFrame:
    """(source_file, line_no) pairs delivered more than once; identicas when all copies agree.

    One aggregation keyed by the pair: the smallest and largest whole row of a pair are equal
    (nulls equal) exactly when all its copies are identical. Both are partial aggregates, so a
    pair with many copies never gathers them in one place.
    """
    row = F.struct(*[F.col(c) for c in movements.columns])
    return (
        movements.groupBy("source_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copias"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .filter(F.col("copias") >= 2)
        .select("source_file", "line_no", "copias", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identicas"))
    )


def admissions_by_age_sex(ledger: DataFrame) -> DataFrame:
    """Admissions, dismissals and balance per month, age band and sex code."""
    banded = ledger.withColumn("faixa_idade", band(whole_number("idade"), domain.AGE_BANDS))
    return banded.groupBy("competenciamov", "faixa_idade", "sexo").agg(*balance_measures())


def dismissal_reason_share(ledger: DataFrame, movement_types: DataFrame) -> DataFrame:
    """Share of each dismissal type among the declared dismissals of a month and state."""
    dismissals = ledger.filter(
        (F.col("tipo") != _EXC) & F.col("tipomovimentacao").isin(*domain.DISMISSAL_CODES)
    )
    counts = dismissals.groupBy("competenciamov", "uf", "tipomovimentacao").agg(
        F.count(F.lit(1)).alias("linhas")
    )
    total = F.sum("linhas").over(Window.partitionBy("competenciamov", "uf"))
    desc = bounded_broadcast(smallest_per_key(movement_types, "codigo", "descricao"))
    return (
        counts.withColumn("participacao", F.col("linhas") / total)
        .join(desc, counts.tipomovimentacao == desc.codigo, "left")
        .select("competenciamov", "uf", "tipomovimentacao", "descricao", "linhas", "participacao")
    )


def exclusion_rate_by_municipality(ledger: DataFrame) -> DataFrame:
    """Declared (MOV, FOR) and excluded (EXC) lines and their ratio per municipality and year."""
    return (
        ledger.groupBy("municipio", year_of_month("competenciamov").alias("ano"))
        .agg(
            F.count(F.when(F.col("tipo") != _EXC, 1)).alias("declaradas"),
            F.count(F.when(F.col("tipo") == _EXC, 1)).alias("excluidas"),
        )
        .withColumn(
            "taxa",
            F.when(F.col("declaradas") > 0, F.col("excluidas") / F.col("declaradas")),
        )
    )


def balance_by_establishment_size(ledger: DataFrame) -> DataFrame:
    """Lines and balance per establishment size band code, movement class and year."""
    return ledger.groupBy(
        "tamestabjan",
        movement_class("tipomovimentacao").alias("movimentacao"),
        year_of_month("competenciamov").alias("ano"),
    ).agg(
        F.sum(_weight()).cast("long").alias("vinculos"),
        F.coalesce(F.sum("saldomovimentacao"), F.lit(0)).cast("long").alias("saldo"),
    )


def hirings(ledger: DataFrame, declared_only: bool = False) -> DataFrame:
    """Ledger lines of class 'Admissões', optionally without exclusions, with parsed pay and
    year."""
    out = ledger.filter(F.col("tipomovimentacao").isin(*domain.ADMISSION_CODES))
    if declared_only:
        out = out.filter(F.col("tipo") != _EXC)
    return out.withColumns(
        {
            "pay": decimal_comma("salario", "decimal(18,2)"),
            "ano": year_of_month("competenciamov"),
        }
    )


def tourism_share_of_hiring(ledger: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Share of tourism activities in the weighted hirings per municipality and year."""
    per_code = (
        hirings(ledger)
        .groupBy("municipio", "ano", "subclasse")
        .agg(F.sum(_weight()).cast("long").alias("_w"))
    )
    from observa.plans.classification import with_tourism_activity

    tagged = with_tourism_activity(per_code, "subclasse", taxonomy)
    return (
        tagged.groupBy("municipio", "ano")
        .agg(
            F.sum("_w").cast("long").alias("admissoes"),
            F.coalesce(F.sum(F.when(F.col("atividade").isNotNull(), F.col("_w"))), F.lit(0))
            .cast("long")
            .alias("turismo"),
        )
        .withColumn(
            "participacao", F.when(F.col("admissoes") != 0, F.col("turismo") / F.col("admissoes"))
        )
    )


def top_activities_by_hiring_month(ledger: DataFrame, hierarchy: DataFrame, n: int = 20) -> DataFrame:
    """The n activity subclasses with most weighted hirings per month, ties by code."""
    per_code = (
        hirings(ledger)
        .groupBy("competenciamov", pad_code("subclasse", 7).alias("codigo7"))
        .agg(F.sum(_weight()).cast("long").alias("admissoes"))
    )
    ranked = top_n(per_code, ["competenciamov"], [F.col("admissoes").desc(), F.col("codigo7").asc_nulls_last()], n)
    names = bounded_broadcast(hierarchy.select(F.col("codigo").alias("_code"), "denominacao"))
    return ranked.join(names, ranked.codigo7 == names._code, "left").select(
        "competenciamov", "posicao", "codigo7", "denominacao", "admissoes"
    )


def top_hiring_occupations_by_municipality(ledger: DataFrame, occupations: DataFrame, n: int = 10) -> DataFrame:
    """The n occupations with most weighted hirings per municipality and year."""
    per_occ = (
        hirings(ledger)
        .filter(F.col("municipio").isNotNull() & F.col("cbo2002ocupacao").isNotNull())
        .groupBy("municipio", "ano", "cbo2002ocupacao")
        .agg(F.sum(_weight()).cast("long").alias("admissoes"))
    )
    ranked = top_n(per_occ, ["municipio", "ano"], [F.col("admissoes").desc(), F.col("cbo2002ocupacao")], n)
    titles = bounded_broadcast(smallest_per_key(occupations, "codigo", "titulo"))
    return ranked.join(titles, ranked.cbo2002ocupacao == titles.codigo, "left").select(
        "municipio", "ano", "posicao", "cbo2002ocupacao", "titulo", "admissoes"
    )


def paid_hirings(ledger: DataFrame) -> DataFrame:
    """Declared hirings with a parsed pay above zero (the pay statistics' population)."""
    return hirings(ledger, declared_only=True).filter(F.col("pay").isNotNull() & (F.col("pay") > 0))


def pay_median_by_occupation(ledger: DataFrame) -> DataFrame:
    """Exact median and mean pay of declared hirings per occupation and year."""
    from observa.operators.relational import exact_median

    paid = paid_hirings(ledger)
    keys = ["cbo2002ocupacao", "ano"]
    stats = paid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("linhas"), F.avg(F.col("pay").cast("double")).alias("media")
    )
    med = exact_median(paid, keys, "pay")
    return join_null_safe(stats, med, keys).select("cbo2002ocupacao", "ano", "linhas", "mediana", "media")


def pay_by_tourism_activity(ledger: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Mean and exact median pay of declared tourism hirings per tourism activity and year."""
    from observa.operators.relational import exact_median
    from observa.plans.classification import with_tourism_activity

    paid = with_tourism_activity(paid_hirings(ledger), "subclasse", taxonomy).filter(
        F.col("atividade").isNotNull()
    )
    keys = ["atividade", "ano"]
    stats = paid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("linhas"), F.avg(F.col("pay").cast("double")).alias("media")
    )
    med = exact_median(paid, keys, "pay")
    return join_null_safe(stats, med, keys).select("atividade", "ano", "linhas", "media", "mediana")


def pay_quantiles_by_activity_approx(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate pay quartiles and 90th percentile per activity subclass and year.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges partial sketches,
    so memory does not grow with the group; its rank error is at most count / accuracy.
    """
    paid = paid_hirings(ledger).withColumn("codigo7", pad_code("subclasse", 7))
    q = F.percentile_approx(F.col("pay").cast("double"), [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        paid.groupBy("codigo7", "ano")
        .agg(F.count(F.lit(1)).alias("linhas"), q.alias("_q"))
        .select(
            "codigo7", "ano", "linhas",
            F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"), F.col("_q")[3].alias("p90"),
        )
    )


def distinct_occupations_by_municipality_approx(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct hired occupations per municipality and year."""
    return (
        hirings(ledger, declared_only=True)
        .filter(F.col("cbo2002ocupacao").isNotNull())
        .groupBy("municipio", "ano")
        .agg(
            F.approx_count_distinct("cbo2002ocupacao", rsd).cast("long").alias("ocupacoes"),
            F.count(F.lit(1)).alias("linhas"),
        )
    )


def average_pay_by_schooling(ledger: DataFrame) -> DataFrame:
    """Mean, count and exact total of parsed hiring pay per schooling code, sex code and year."""
    paid = hirings(ledger, declared_only=True).filter(F.col("pay").isNotNull())
    return paid.groupBy("graudeinstrucao", "sexo", "ano").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.avg(F.col("pay").cast("double")).alias("media"),
        F.sum("pay").cast("decimal(28,2)").alias("total"),
    )


# ---------------------------------------------------------------------------------------------
# Validation: lines whose sign, type, municipality, age, hours or pay cannot be used.

QUARANTINE_RULES = ("sinal", "tipo", "municipio", "idade", "horas", "salario")


def with_quarantine_reasons(lines: DataFrame, municipalities: DataFrame, sign_col: str = "_declared_sign") -> DataFrame:
    """Add ``motivos``: the failed rule names, in rule order (empty when the line is valid).

    The municipality rule is a broadcast semi-lookup against the distinct codes.
    """
    codes = bounded_broadcast(
        municipalities.filter(F.col("cdibge6d").isNotNull()).select(F.col("cdibge6d").alias("_known")).distinct()
    )
    checked = lines.join(codes, F.col("municipio") == F.col("_known"), "left")
    age = whole_number("idade")
    hours = decimal_comma("horascontratuais", "double")
    pay = decimal_comma("salario", "double")
    known_type = F.col("tipomovimentacao").isin(*domain.ADMISSION_CODES, *domain.DISMISSAL_CODES)
    failures = [
        (~F.coalesce(F.col(sign_col).isin(1, -1), F.lit(False)), "sinal"),
        (~F.coalesce(known_type, F.lit(False)), "tipo"),
        (F.col("_known").isNull(), "municipio"),
        (~F.coalesce(age.between(10, 100), F.lit(False)), "idade"),
        (~F.coalesce(hours.between(0, 80) & ~F.isnan(hours), F.lit(False)), "horas"),
        (F.coalesce(pay.isNull() | F.isnan(pay), F.lit(True)), "salario"),
    ]
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in failures]), lambda x: x.isNotNull()
    )
    return checked.withColumn("motivos", reasons).drop("_known")


def split_quarantine(movements: DataFrame, municipalities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ledger split into (valid lines, quarantined lines with their reasons)."""
    lines = tagged_lines(movements).withColumn("_declared_sign", F.col("saldomovimentacao"))
    ledger = lines.withColumn("saldomovimentacao", reverse_sign("saldomovimentacao", F.col("tipo") == _EXC))
    checked = with_quarantine_reasons(ledger, municipalities)
    valid = checked.filter(F.size("motivos") == 0).select(*LEDGER_COLUMNS)
    bad = checked.filter(F.size("motivos") > 0).select("source_file", "line_no", "tipo", "motivos")
    return valid, bad


def ledger_quarantine(movements: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Ledger lines failing at least one validation rule, with the failed rule names."""
    return split_quarantine(movements, municipalities)[1]


def movement_column_profile(movements: DataFrame) -> DataFrame:
    """Null count, distinct count and most frequent value of every movement column.

    The table is unpivoted into (column, value as text) and counted per pair with map-side
    combining; the per-column figures are then plain aggregates. The most frequent value is the
    minimum of (-count, value), so ties go to the smallest text, and no window gathers a column's
    values in one task.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).cast("string").alias("valor")) for c in movements.columns])
    )
    pairs = movements.select(cells.alias("cell")).select("cell.*").groupBy("coluna", "valor").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = F.min(F.when(F.col("valor").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("valor").alias("v"))))
    return pairs.groupBy("coluna").agg(
        F.sum("n").cast("long").alias("linhas"),
        F.coalesce(F.sum(F.when(F.col("valor").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("nulos"),
        F.count("valor").alias("distintos"),
        top.alias("_top"),
    ).select(
        "coluna", "linhas", "nulos", "distintos",
        F.col("_top.v").alias("mais_frequente"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("long").alias("frequencia"),
    )


def balance_by_occupation_family_month(ledger: DataFrame, occupations: DataFrame) -> DataFrame:
    """Admissions, dismissals and balance per occupation family and month.

    The family is the first four digits of the six-digit occupation code (null codes form their
    own group). Lines are summed per occupation code first, so the family roll-up and the count
    of distinct occupations run over the small per-code aggregate; ``ocupacoes_listadas`` counts
    the family's codes present in the occupation table.
    """
    per_code = _partial_balance(ledger, ["competenciamov", "cbo2002ocupacao"])
    listed = bounded_broadcast(
        occupations.filter(F.col("codigo").isNotNull()).select(F.col("codigo").alias("_listed")).distinct()
    )
    tagged = per_code.join(listed, per_code.cbo2002ocupacao == listed._listed, "left").withColumn(
        "familia", F.substring("cbo2002ocupacao", 1, 4)
    )
    return tagged.groupBy("familia", "competenciamov").agg(
        F.sum("admissoes").cast("long").alias("admissoes"),
        F.sum("desligamentos").cast("long").alias("desligamentos"),
        F.sum("saldo").cast("long").alias("saldo"),
        F.count_distinct("_listed").alias("ocupacoes_listadas"),
    )
