"""Registry of tourism service providers: cleaning, home-state matching and its reports.

Input is one row per data row of the category workbooks, with the file it came from. The file
stem names the provider category. Cleaning is column expressions only; the home-state match is
a broadcast join against the fixed municipality table.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from observa import domain
from observa.functions import (
    file_stem,
    is_lock_file,
    recase_words,
    replace_values,
    squash_spaces,
    strip_numbers,
    title_case,
)
from observa.operators.relational import bounded_broadcast
from observa.session import ensure_checkpoint_dir

REGISTRY_COLUMNS = (
    "source_file", "row_no", "nome_fantasia", "situacao_cadastral", "municipio", "endereco", "telefone",
    "email", "website", "nome", "data_atualizacao", "valor", "regiao_turistica",
)

_TRADE_NAME_WORDS = {w: w.lower() for w in domain.TRADE_NAME_PARTICLES}
_CATEGORY_WORDS = dict(domain.CATEGORY_NAME_RULES)


def registry_rows(providers: DataFrame) -> DataFrame:
    """Provider rows without lock files, each (source_file, row_no) once."""
    return providers.filter(~is_lock_file("source_file")).dropDuplicates(["source_file", "row_no"])


def clean_providers(providers: DataFrame, run_date: _dt.date | None = None, extension: str = ".csv") -> DataFrame:
    """Cleaned registry rows before the home-state match (municipality aliases applied).

    The category is the file stem: the file name without its folder and ``extension``.
    """
    run_date = run_date or _dt.date.today()
    stem = file_stem("source_file", extension)
    guide = stem == F.lit(domain.TOUR_GUIDE_CATEGORY)

    def blank_for_guides(c):
        return F.when(guide, F.lit("")).otherwise(c)

    trade = recase_words(strip_numbers(title_case("nome_fantasia")), _TRADE_NAME_WORDS)
    return registry_rows(providers).select(
        "source_file",
        "row_no",
        blank_for_guides(trade).alias("nome_fantasia"),
        "situacao_cadastral",
        replace_values("municipio", domain.REGISTRY_MUNICIPALITY_ALIASES).alias("municipio"),
        blank_for_guides(title_case("endereco_completo_comercial")).alias("endereco"),
        blank_for_guides(F.col("telefone_comercial")).alias("telefone"),
        blank_for_guides(F.lower("email_comercial")).alias("email"),
        blank_for_guides(F.col("website")).alias("website"),
        title_case(stem, _CATEGORY_WORDS).alias("nome"),
        F.lit(run_date.strftime("%Y/%m/%d")).alias("data_atualizacao"),
        F.lit(1).alias("valor"),
    )


PROVIDER_FIELDS = (
    "nome_fantasia", "situacao_cadastral", "municipio", "endereco_completo_comercial", "telefone_comercial",
    "email_comercial", "website",
)


#: Column headers of the delivered category files.
PROVIDER_HEADERS = {
    "nome_fantasia": "Nome Fantasia",
    "situacao_cadastral": "Situação Cadastral",
    "municipio": "Município",
    "endereco_completo_comercial": "Endereço Completo Comercial",
    "telefone_comercial": "Telefone Comercial",
    "email_comercial": "E-mail Comercial",
    "website": "Website",
}


def providers_from_workbook_rows(rows: DataFrame) -> DataFrame:
    """Provider rows from decoded category workbooks (``observa.sources.workbooks``).

    Each sheet's first row names the fields; data rows are bound to it by name, so workbooks
    with differing column orders or missing columns line up (missing fields are null). The
    workbook path becomes ``source_file`` and the sheet row number ``row_no``.
    """
    from observa.sources.workbooks import rows_as_records

    records = rows_as_records(rows)
    return records.select(
        F.col("source").alias("source_file"),
        "row_no",
        *[F.col("record")[f].alias(f) for f in PROVIDER_FIELDS],
    )


def _home_state(municipalities: DataFrame) -> DataFrame:
    return municipalities.filter(F.col("uf") == domain.HOME_STATE_CODE).select(
        F.col("nome_mun").alias("_name"), "regiao_turistica"
    )


def provider_registry(providers: DataFrame, municipalities: DataFrame, run_date: _dt.date | None = None,
                      extension: str = ".csv") -> DataFrame:
    """Cleaned providers located in home-state municipalities, with their tourist region.

    The match is an inner join on the exact name; a name listed twice yields two rows.
    """
    clean = clean_providers(providers, run_date, extension)
    dim = bounded_broadcast(_home_state(municipalities))
    return clean.join(dim, clean.municipio == dim._name, "inner").select(*REGISTRY_COLUMNS)


def provider_unmatched(providers: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Registry rows the home-state match drops, with the reason, for alias maintenance."""
    clean = clean_providers(providers).select("source_file", "row_no", "municipio")
    home = bounded_broadcast(_home_state(municipalities).select("_name").distinct())
    other = bounded_broadcast(
        municipalities.filter(F.col("uf") != domain.HOME_STATE_CODE).select(F.col("nome_mun").alias("_other")).distinct()
    )
    dropped = clean.join(home, clean.municipio == home._name, "left_anti")
    flagged = dropped.join(other, dropped.municipio == other._other, "left")
    motivo = (
        F.when(F.col("municipio").isNull(), F.lit("sem_municipio"))
        .when(F.col("_other").isNotNull(), F.lit("fora_do_estado"))
        .otherwise(F.lit("desconhecido"))
    )
    return flagged.select("source_file", "row_no", "municipio", motivo.alias("motivo"))


def provider_registry_changes(snapshots: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Providers added, removed or changing status from one dated delivery to the next.

    A provider (``registro``) is listed on a date if it has a row there, outside lock files, in a
    home-state municipality. Its listings in date order show all changes in one pass: a gap before a
    listing is an addition, one behind it a removal on the next date.
    """
    dates = snapshots.select("data_carga").distinct()
    # One row per delivery, so a single window is small.
    order = Window.orderBy("data_carga")
    dates = dates.select(
        "data_carga", F.row_number().over(order).alias("n"), F.lag("data_carga").over(order).alias("data_anterior"), F.lead("data_carga").over(order).alias("data_seguinte")
    )
    home = _home_state(municipalities).select(F.col("_name").alias("municipio")).distinct()
    listed = (
        snapshots.where(~is_lock_file("source_file"))
        .select("data_carga", "registro", "situacao_cadastral", replace_values("municipio", domain.REGISTRY_MUNICIPALITY_ALIASES).alias("municipio"))
        .dropDuplicates(["data_carga", "registro"])
        .join(home, "municipio", "left_semi")
        .join(dates, "data_carga")
    )
    listings = Window.partitionBy("registro").orderBy("n")
    before, after, status = F.lag("n").over(listings), F.lead("n").over(listings), F.col("situacao_cadastral")
    known = listed.select("*", F.coalesce(before == F.col("n") - 1, F.lit(False)).alias("held"), F.coalesce(after == F.col("n") + 1, F.lit(False)).alias("stays"), F.lag(status).over(listings).alias("before"))

    def change(when: Column, date: str, previous: str, kind: str, old: Column, new: Column) -> Column:
        return F.when(when, F.struct(
            F.col(date).alias("data_carga"), F.col(previous).alias("data_anterior"), "registro", F.lit(kind).alias("mudanca"),
            old.alias("situacao_anterior"), new.alias("situacao_atual"), "municipio",
        ))

    none = F.lit(None).cast("string")
    changes = F.array(
        change(~F.col("held") & F.col("data_anterior").isNotNull(), "data_carga", "data_anterior", "incluido", none, status),
        change(F.col("held") & ~status.eqNullSafe(F.col("before")), "data_carga", "data_anterior", "situacao", F.col("before"), status),
        change(~F.col("stays") & F.col("data_seguinte").isNotNull(), "data_seguinte", "data_carga", "removido", status, none),
    )
    return known.select(F.inline(F.filter(changes, lambda c: c.isNotNull())))


def provider_counts_by_region_category(registry: DataFrame) -> DataFrame:
    """Providers and distinct municipalities per tourist region, category and status."""
    return registry.groupBy("regiao_turistica", "nome", "situacao_cadastral").agg(
        F.sum("valor").cast("long").alias("prestadores"),
        F.count_distinct("municipio").alias("municipios"),
    )


def provider_duplicate_listings(registry: DataFrame) -> DataFrame:
    """Trade names listed more than once in a municipality, with their categories."""
    named = registry.filter(F.col("nome_fantasia").isNotNull() & (F.col("nome_fantasia") != ""))
    keyed = named.withColumn("chave_nome", squash_spaces(F.lower("nome_fantasia")))
    grouped = keyed.groupBy("chave_nome", "municipio").agg(
        F.count_distinct("source_file", "row_no").alias("listagens"),
        F.array_sort(F.collect_set("nome")).alias("categorias"),
    )
    return grouped.filter(F.col("listagens") >= 2)


def provider_status_by_category(providers: DataFrame) -> DataFrame:
    """Share of each registration status within each category, over the whole registry."""
    rows = registry_rows(providers).withColumn("categoria", file_stem("source_file", ".csv"))
    counts = rows.groupBy("categoria", "situacao_cadastral").agg(F.count(F.lit(1)).alias("prestadores"))
    total = F.sum("prestadores").over(Window.partitionBy("categoria"))
    return counts.withColumn("participacao", F.col("prestadores") / total)


def providers_and_jobs_by_municipality(
    registry: DataFrame, municipalities: DataFrame, ledger: DataFrame, taxonomy: DataFrame
) -> DataFrame:
    """Per home-state municipality code: registered providers and the tourism net job balance."""
    from observa.plans.classification import with_tourism_activity

    home = municipalities.filter((F.col("uf") == domain.HOME_STATE_CODE) & F.col("cdibge6d").isNotNull())
    codes = home.groupBy("cdibge6d").agg(F.min("nome_mun").alias("nome_mun"))
    names = bounded_broadcast(home.select(F.col("cdibge6d").alias("_code"), F.col("nome_mun").alias("_name")).distinct())
    listed = registry.select("source_file", "row_no", "municipio").join(names, F.col("municipio") == F.col("_name"))
    providers = listed.groupBy("_code").agg(F.count_distinct("source_file", "row_no").alias("prestadores"))
    per_code = ledger.groupBy("municipio", "subclasse").agg(F.sum("saldomovimentacao").alias("_s"))
    tourism = (
        with_tourism_activity(per_code, "subclasse", taxonomy)
        .filter(F.col("atividade").isNotNull())
        .groupBy(F.col("municipio").alias("_mcode"))
        .agg(F.sum("_s").alias("_saldo"))
    )
    return (
        codes.join(providers, codes.cdibge6d == providers._code, "left")
        .join(tourism, codes.cdibge6d == tourism._mcode, "left")
        .select(
            "cdibge6d",
            "nome_mun",
            F.coalesce("prestadores", F.lit(0)).cast("long").alias("prestadores"),
            F.coalesce("_saldo", F.lit(0)).cast("long").alias("saldo_turismo"),
        )
    )


def contact_memberships(providers: DataFrame) -> DataFrame:
    """(node, key) pairs: each registry row with its normalised phone and e-mail keys.

    A phone key is the digits of the phone (at least 8); an e-mail key is the trimmed,
    lower-cased address. Keys held by a single row link nothing and are dropped here.
    """
    rows = registry_rows(providers)
    node = F.struct("source_file", "row_no").alias("node")
    digits = F.regexp_replace("telefone_comercial", r"[^0-9]", "")
    email = F.lower(F.trim("email_comercial"))
    phones = rows.select(node, F.when(F.length(digits) >= 8, F.concat(F.lit("tel:"), digits)).alias("key"))
    emails = rows.select(node, F.when(email != "", F.concat(F.lit("mail:"), email)).alias("key"))
    keys = phones.unionByName(emails).filter(F.col("key").isNotNull()).distinct()
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("_nodes")).filter(F.col("_nodes") >= 2).select("key")
    return keys.join(shared, "key", "left_semi")


def provider_contact_components(providers: DataFrame) -> DataFrame:
    """Registry rows grouped into businesses through shared phones or e-mails, transitively.

    Rows are linked by number, as every round of linking would pass on and store their file names again.
    """
    from observa.operators.graph import connected_components

    ensure_checkpoint_dir(providers.sparkSession)
    held = contact_memberships(providers).groupBy("node").agg(F.collect_list("key").alias("keys"))
    # Stored once, as the numbers differ from run to run.
    rows = held.select(F.monotonically_increasing_id().alias("id"), "node", "keys").checkpoint()
    uses = rows.select("id", F.explode("keys").alias("contact"))
    # A contact is named by the smallest row that holds it. Contacts with the same name share that row.
    names = uses.groupBy("contact").agg(F.min("id").alias("key"))
    comps = connected_components(uses.join(names, "contact").select("id", "key"), "id", "key").join(rows.select("id", "node"), "id")
    groups = comps.groupBy("component").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("tamanho"))
    return comps.join(groups, "component").select(
        F.col("node.source_file").alias("source_file"),
        F.col("node.row_no").alias("row_no"),
        F.col("first.source_file").alias("grupo_source_file"),
        F.col("first.row_no").alias("grupo_row_no"),
        "tamanho",
    )
