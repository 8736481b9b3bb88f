"""Tax revenue workbooks: the banded activity report, the municipality and tax crosstabs.

Input is one row per sheet row, ``(source, sheet, row_no, cells)``, as decoded from the
workbooks. Each job repairs one sheet layout into a long table. All windows are partitioned by
workbook, and crosstabs are unpivoted with ``posexplode`` against each workbook's own header, so
workbooks with different months need no common schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from observa import domain
from observa.functions import fold_accents, pad_code, replace_values
from observa.operators.relational import bounded_broadcast
from observa.operators.reshape import cell, crosstab_cells, forward_fill_ranges, header_labels, unband

_TOTAL = domain.TOTAL_LABEL


def _sheet(rows: DataFrame, name: str) -> DataFrame:
    return rows.filter(F.col("sheet") == name)


def _blank(c) -> F.Column:
    return c.isNull() | (c == "")


def period_marker() -> F.Column:
    """The default period marker of the activity report: a valid ``yyyyMM`` alone in its row.

    A six-digit code with a description is a detail row (a subclass that lost its leading zero),
    not a marker.
    """
    others_blank = F.forall(F.slice(F.col("cells"), 2, 1 << 20), lambda x: x.isNull() | (x == ""))
    return (
        F.col("c1").rlike(r"^\d{6}$")
        & F.substring("c1", 5, 2).try_cast("int").between(1, 12)
        & others_blank
    )


def activity_report_rows(rows: DataFrame, marker: F.Column | None = None) -> DataFrame:
    """CNAE sheet rows with their period (``data``), marker rows removed.

    ``marker`` decides which rows open a period (over ``c1``..``c4`` and ``cells``); the marker's
    first cell is the period.
    """
    sheet = _sheet(rows, "CNAE").select("source", "row_no", *[cell(i).alias(f"c{i}") for i in range(1, 5)], "cells")
    return unband(sheet, marker if marker is not None else period_marker(), F.col("c1"), "data", ["source"], ["row_no"])


def report_details(banded: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Detail rows of an activity report whose rows have their period, with parsed values and section name."""
    details = banded.filter(
        F.col("data").isNotNull()
        & F.col("c2").isNotNull()
        & (F.col("c2") != _TOTAL)
        & ~F.col("c1").eqNullSafe(F.lit(domain.ACTIVITY_REPORT_HEADER))
    )
    sections = bounded_broadcast(hierarchy.select(F.col("codigo").alias("_code"), F.col("secao_nome").alias("atividade")))
    return details.join(sections, pad_code("c1", 7) == F.col("_code"), "left").withColumns({
        "cod_subclasse": F.col("c1"),
        "subclasse": F.col("c2"),
        "valor_total": F.col("c3").try_cast("decimal(18,2)"),
        "qtd_contribuintes": F.col("c4").try_cast("bigint"),
    })


REPORT_COLUMNS = ("cod_subclasse", "subclasse", "valor_total", "qtd_contribuintes", "data", "atividade")


def revenue_by_activity(rows: DataFrame, hierarchy: DataFrame, marker: F.Column | None = None) -> DataFrame:
    """One row per subclass detail and period with revenue, taxpayers and section name."""
    return report_details(activity_report_rows(rows, marker), hierarchy).select("source", "row_no", *REPORT_COLUMNS)


def activity_report_from_lines(lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The same from one long report, given as ``linha`` (its lines' numbers) and ``cells``.

    A period holds for all lines below it up to the next one, however far that is.
    """
    cut = lines.select("linha", *[cell(i).alias(f"c{i}") for i in range(1, 5)], "cells")
    marked = cut.withColumn("marker", F.coalesce(period_marker(), F.lit(False))).withColumn("data", F.when(F.col("marker"), F.col("c1")))
    return report_details(forward_fill_ranges(marked, ["data"], "linha").where("not marker"), hierarchy).select("linha", *REPORT_COLUMNS)


def home_state_names(municipalities: DataFrame) -> DataFrame:
    """Home-state municipalities keyed by their upper-case, accent-folded name."""
    key = fold_accents(F.upper(F.col("nome_mun")), domain.ACCENTED_CAPITALS, domain.ASCII_CAPITALS)
    return municipalities.filter(F.col("uf") == domain.HOME_STATE_CODE).select(
        key.alias("_key"), "codibge", "cdibge6d", "nome_mun", "regiao_turistica"
    )


def municipality_cells(rows: DataFrame) -> DataFrame:
    """Municipality x month crosstab in long form: (source, row_no, municipio, ano_mes, valor).

    Total rows and columns, the federal district and state rows are dropped; rows without a name stay.
    Names are repaired by whole-value alias.
    """
    long = crosstab_cells(_sheet(rows, "Município"))
    name = F.col("name")
    return long.filter(
        ~F.col("label").eqNullSafe(F.lit(_TOTAL))
        & (name.isNull() | ~(name.isin(_TOTAL, "DISTRITO FEDERAL") | name.startswith("ESTADO ")))
    ).select(
        "source",
        "row_no",
        replace_values(name, domain.REVENUE_MUNICIPALITY_ALIASES).alias("municipio"),
        F.col("label").alias("ano_mes"),
        F.col("value").try_cast("decimal(18,2)").alias("valor"),
    )


def revenue_by_municipality(rows: DataFrame, municipalities: DataFrame) -> DataFrame:
    """The municipality crosstab as a long table with the municipality's attributes.

    Names are matched against the folded home-state names; a name listed twice yields one row per
    listing, and one without a match keeps null attributes.
    """
    kept = municipality_cells(rows)
    dim = bounded_broadcast(home_state_names(municipalities))
    return kept.join(dim, kept.municipio == dim._key, "left").select(
        "source", "row_no", "municipio", "ano_mes", "valor", "codibge", "cdibge6d", "nome_mun", "regiao_turistica"
    )


def tax_cells(rows: DataFrame) -> DataFrame:
    """Receita sheet in long form: (source, row_no, pos, periodo, imposto, valor), total row and total
    column dropped."""
    long = crosstab_cells(_sheet(rows, "Receita"))
    return long.filter(
        ~F.col("label").eqNullSafe(F.lit(_TOTAL)) & ~F.col("name").eqNullSafe(F.lit(_TOTAL))
    ).select(
        "source", "row_no", "pos", F.col("label").alias("periodo"), F.col("name").alias("imposto"),
        F.col("value").try_cast("decimal(18,2)").alias("valor"),
    )


def _tax_column(name: str) -> str:
    return name.lower().replace(" ", "_")


def revenue_by_tax(rows: DataFrame) -> DataFrame:
    """Tax x period crosstab transposed: one row per source and period, one column per tax.

    A conditional aggregation per known tax replaces a dynamic pivot, so the output schema is
    fixed and no extra pass collects the distinct tax names.
    """
    cells = tax_cells(rows)
    per_pos = cells.groupBy("source", "pos").agg(
        *[F.max(F.when(F.col("imposto") == t, F.col("valor"))).alias(_tax_column(t)) for t in domain.REVENUE_TAXES]
    )
    periods = header_labels(_sheet(rows, "Receita")).filter(~F.col("label").eqNullSafe(F.lit(_TOTAL)))
    return periods.join(per_pos, ["source", "pos"], "left").select(
        "source", F.col("label").alias("periodo"), *[_tax_column(t) for t in domain.REVENUE_TAXES]
    )


def tax_share_by_month(rows: DataFrame) -> DataFrame:
    """Revenue of each tax per period over all workbooks, and its share of the period total."""
    cells = tax_cells(rows).filter(F.col("valor").isNotNull())
    per_tax = cells.groupBy("periodo", "imposto").agg(F.sum("valor").cast("decimal(28,2)").alias("valor"))
    total = F.sum("valor").over(Window.partitionBy("periodo"))
    return per_tax.withColumn(
        "participacao", F.when(total != 0, (F.col("valor") / total).cast("double"))
    )


def all_reports(rows: DataFrame, by_activity: DataFrame) -> DataFrame:
    """The three sheets as one long table: (source, sheet, row_no, periodo, chave, valor).

    ``chave`` is the subclass code, the municipality or the tax. Crosstab columns without a label and
    rows without a filled cell give nothing.
    """
    filled = rows.where((F.col("sheet") == "CNAE") | F.exists("cells", lambda c: ~_blank(c)))
    parts = [
        by_activity.select("source", F.lit("CNAE").alias("sheet"), "row_no", F.col("data").alias("periodo"), F.col("cod_subclasse").alias("chave"), F.col("valor_total").alias("valor")),
        municipality_cells(filled).select("source", F.lit("Município").alias("sheet"), "row_no", F.col("ano_mes").alias("periodo"), F.col("municipio").alias("chave"), "valor"),
        tax_cells(filled).select("source", F.lit("Receita").alias("sheet"), "row_no", "periodo", F.col("imposto").alias("chave"), "valor"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).where((F.col("sheet") == "CNAE") | ~_blank(F.col("periodo")))


def revenue_report_totals_check(rows: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Printed totals against the sum of the detail rows, per workbook, sheet and period.

    ``confere`` allows 0.05 per summed value plus 0.01 of rounding; a missing total row fails.
    """
    details = revenue_by_activity(rows, hierarchy)
    cnae_sum = details.groupBy("source", "data").agg(
        F.sum("valor_total").alias("soma_detalhe"), F.count("valor_total").alias("_n")
    )
    banded = activity_report_rows(rows)
    printed = (
        banded.filter(F.col("data").isNotNull() & (F.col("c2") == _TOTAL))
        .groupBy("source", "data")
        .agg(F.first(F.col("c3").try_cast("decimal(18,2)"), ignorenulls=True).alias("soma_impressa"))
    )
    cnae = cnae_sum.join(printed, ["source", "data"], "left").select(
        "source", F.lit("CNAE").alias("sheet"), F.col("data").alias("periodo"), "soma_detalhe", "soma_impressa", "_n"
    )
    parts = [cnae]
    for sheet in ("Município", "Receita"):
        long = crosstab_cells(_sheet(rows, sheet)).filter(~F.col("label").eqNullSafe(F.lit(_TOTAL)))
        val = F.col("value").try_cast("decimal(18,2)")
        is_total = F.col("name").eqNullSafe(F.lit(_TOTAL))
        per_label = long.groupBy("source", "pos", "label").agg(
            F.sum(F.when(~is_total, val)).alias("soma_detalhe"),
            F.count(F.when(~is_total, val)).alias("_n"),
            F.first(F.when(is_total, val), ignorenulls=True).alias("soma_impressa"),
            F.max(is_total.cast("int")).alias("_has_total"),
        )
        labels = header_labels(_sheet(rows, sheet)).filter(~F.col("label").eqNullSafe(F.lit(_TOTAL)))
        parts.append(
            labels.join(per_label.drop("label"), ["source", "pos"], "left").select(
                "source", F.lit(sheet).alias("sheet"), F.col("label").alias("periodo"), "soma_detalhe",
                "soma_impressa", F.coalesce("_n", F.lit(0)).alias("_n"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    tolerance = F.col("_n") * F.lit(0.05) + F.lit(0.01)
    diff = F.abs(F.col("soma_detalhe") - F.col("soma_impressa"))
    return out.select(
        "source",
        "sheet",
        "periodo",
        F.col("soma_detalhe").cast("decimal(28,2)").alias("soma_detalhe"),
        F.col("soma_impressa").cast("decimal(28,2)").alias("soma_impressa"),
        F.coalesce(diff <= tolerance, F.lit(False)).alias("confere"),
    )


def revenue_by_region_month(by_municipality: DataFrame) -> DataFrame:
    """Municipal revenue per tourist region and month; unmatched names form a null region."""
    return by_municipality.groupBy("regiao_turistica", "ano_mes").agg(
        F.sum("valor").cast("decimal(28,2)").alias("valor"),
        F.count_distinct(F.when(F.col("valor").isNotNull(), F.col("municipio"))).alias("municipios"),
    )


def tourism_revenue_by_activity_month(by_activity: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Revenue and taxpayers of tourism activities per month, over the repaired report."""
    from observa.plans.classification import with_tourism_activity

    tagged = with_tourism_activity(by_activity, "cod_subclasse", taxonomy).filter(F.col("atividade").isNotNull())
    return tagged.groupBy("atividade", "data").agg(
        F.sum("valor_total").cast("decimal(28,2)").alias("valor_total"),
        F.sum("qtd_contribuintes").cast("long").alias("contribuintes"),
        F.count_distinct("source").alias("fontes"),
    )


def top_municipalities_by_revenue(by_municipality: DataFrame, n: int = 10) -> DataFrame:
    """The n municipalities with the highest yearly revenue in each workbook."""
    yearly = (
        by_municipality.filter(F.col("municipio").isNotNull())
        .withColumn("ano", F.substring("ano_mes", 1, 4))
        .groupBy("source", "ano", "municipio")
        .agg(F.sum("valor").cast("decimal(28,2)").alias("total"))
    )
    w = Window.partitionBy("source", "ano").orderBy(F.col("total").desc_nulls_last(), F.col("municipio"))
    return (
        yearly.withColumn("posicao", F.row_number().over(w))
        .filter(F.col("posicao") <= n)
        .select("source", "ano", "posicao", "municipio", "total")
    )


def revenue_year_over_year(by_municipality: DataFrame) -> DataFrame:
    """Monthly revenue per municipality against the same month one year earlier."""
    monthly = (
        by_municipality.filter(F.col("municipio").isNotNull() & F.col("ano_mes").rlike(r"^\d{6}$"))
        .groupBy("municipio", "ano_mes")
        .agg(F.sum("valor").cast("decimal(28,2)").alias("valor"))
        .withColumn("_m", F.col("ano_mes").cast("int"))
    )
    w = Window.partitionBy("municipio").orderBy("_m").rangeBetween(-100, -100)
    prev = F.max("valor").over(w)
    return monthly.select(
        "municipio",
        "ano_mes",
        "valor",
        prev.alias("anterior"),
        F.when(prev != 0, (F.col("valor") / prev).cast("double") - 1).alias("variacao"),
    )


def revenue_unmatched_municipalities(by_municipality: DataFrame) -> DataFrame:
    """Names in the revenue crosstabs matching no home-state municipality."""
    return (
        by_municipality.filter(F.col("nome_mun").isNull())
        .groupBy("municipio")
        .agg(F.count_distinct("source").alias("fontes"), F.count(F.lit(1)).alias("celulas"))
    )
