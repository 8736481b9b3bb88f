"""Jobs over a folder of input tables: each function takes ``(spark, tables_dir)``, reads the
Parquet tables it needs from ``tables_dir`` and returns the resulting DataFrame.

Jobs whose result is delivered also write it: tables and files have fixed places under the session's
shared storage folder (``spark.checkpoint.dir``) or the given ``out_dir``, and a rerun replaces them.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from observa import domain
from observa.functions import reverse_sign
from observa.plans import classification, dashboard, labor, ledger_history as history, pay_gap, registry, revenue, services, tourism, wellbeing
from observa.session import ensure_checkpoint_dir, new_run_folder, storage_root
from observa.sources.delimited import CSV_WRITE_OPTIONS, publish_delimited, read_snapshot, write_delimited, write_snapshot
from observa.sources.movement_text import path_below, scan_movement_archives, scan_movement_text
from observa.sources.series import scan_series
from observa.sources.tables import read_table
from observa.sources.text_records import scan_delimited, scan_parts, scan_records
from observa.sources.workbooks import scan_workbooks
from observa.streaming import movements as streams


def _today() -> str:
    return _dt.date.today().strftime("%Y%m%d")


def _movements(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "movements")


def _ledger(spark: SparkSession, d: str, movement_types: tuple[int, ...] | None = None) -> DataFrame:
    """The ledger, or its lines of some movement types. As copies of a line are equal, these are chosen
    before the shuffle that drops copies."""
    lines = _movements(spark, d)
    return labor.labor_ledger(lines if movement_types is None else lines.where(F.col("tipomovimentacao").isin(*movement_types)))


def _reader(spark: SparkSession, d: str):
    def read(name: str) -> DataFrame:
        return read_table(spark, d, name)

    return read


def _hierarchy(spark: SparkSession, d: str) -> DataFrame:
    return classification.activity_hierarchy(read_table(spark, d, "activity_outline"))


def published(rows: DataFrame, name: str, out_dir: str | None = None, headers: list[str] | None = None) -> DataFrame:
    """``rows``, worked out once and also written as the file ``name`` in place of the previous one."""
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    stored = rows.checkpoint()
    publish_delimited(stored, f"{out_dir or storage_root(spark) + '/published'}/{name}", headers)
    return stored


# --- labour ledger and fact -------------------------------------------------------------------


def labor_ledger(spark: SparkSession, tables_dir: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Signed ledger of all movement lines, written as the snapshot of ``run_date`` (today by
    default) in place of an earlier one, and read back from it."""
    run_date = run_date or _today()
    out = out_dir or f"{storage_root(spark)}/labor_ledger"
    write_snapshot(_ledger(spark, tables_dir), out, run_date)
    return read_snapshot(spark, out, run_date)


def labor_ledger_from_text(spark: SparkSession, files_dir: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Signed ledger of the movement text files below ``files_dir``, written to ``out_dir`` as the
    snapshot of ``run_date`` (today by default) in place of an earlier one, and read back."""
    run_date = run_date or _today()
    out = out_dir or f"{storage_root(spark)}/labor_ledger_from_text"
    write_snapshot(labor.labor_ledger(scan_movement_text(spark, files_dir, labor.MOVEMENT_DATA_COLUMNS)), out, run_date)
    return read_snapshot(spark, out, run_date)


def labor_ledger_from_archives(spark: SparkSession, files_dir: str, run_date: str | None = None, out_dir: str | None = None) -> DataFrame:
    """The same ledger from the movement files in the zip archives below ``files_dir``."""
    run_date = run_date or _today()
    out = out_dir or f"{storage_root(spark)}/labor_ledger_from_archives"
    write_snapshot(labor.labor_ledger(scan_movement_archives(spark, files_dir, labor.MOVEMENT_DATA_COLUMNS)), out, run_date)
    return read_snapshot(spark, out, run_date)


def balance_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How later deliveries revised each month's job balance per state."""
    return labor.balance_revisions(_ledger(spark, tables_dir))


def ledger_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values that changed in ledger lines between dated deliveries."""
    return labor.ledger_snapshot_diff(read_table(spark, tables_dir, "movement_snapshots"))


def ledger_history(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Versions of every ledger line over the dated deliveries, kept as changes only.

    Deliveries that the ``store`` of an earlier run lacks are added to it; without one, a new store is made.
    """
    snapshots = read_table(spark, tables_dir, "movement_snapshots")
    store = store or new_run_folder(spark, "ledger_history")
    added = history.added_deliveries(spark, store)
    for date in sorted({r.data_carga for r in snapshots.select("data_carga").distinct().collect()} - added.keys()):
        history.add_delivery(spark, store, date, snapshots.where(F.col("data_carga") == F.lit(date)))
    return history.stored_history(spark, store)


def net_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hirings and dismissals that no exclusion has cancelled."""
    return labor.net_movements(_movements(spark, tables_dir))


def home_state_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines of the home state with its letter code."""
    return labor.home_state_ledger(_movements(spark, tables_dir))


def labor_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded, banded and enriched dashboard fact, one row per ledger line and lookup match."""
    t = _reader(spark, tables_dir)
    return labor.labor_fact(
        _ledger(spark, tables_dir), t("movement_types"), t("occupations"), t("municipalities"),
        t("activity_outline"),
    )


def labor_fact_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement class, age and hours bands, parsed pay and month date per ledger line."""
    return labor.fact_bands(_ledger(spark, tables_dir))


def labor_fact_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sex, yes/no flags and information origin as display labels per ledger line."""
    return labor.fact_flags(_ledger(spark, tables_dir))


def labor_fact_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every coded attribute of each ledger line as its display label."""
    return labor.fact_labels(_ledger(spark, tables_dir))


def labor_fact_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement-type, occupation, municipality and section lookups per ledger line (fan-out kept)."""
    t = _reader(spark, tables_dir)
    return labor.fact_lookups(
        _ledger(spark, tables_dir), t("movement_types"), t("occupations"), t("municipalities"),
        t("activity_outline"),
    )


# --- balances ---------------------------------------------------------------------------------


def net_balance_by_month_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions, dismissals, balance and lines per month and municipality."""
    return labor.net_balance_by_month_municipality(
        _ledger(spark, tables_dir), read_table(spark, tables_dir, "municipalities")
    )


def net_balance_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance per tourist region and month in the home state."""
    return labor.net_balance_by_region_month(
        _ledger(spark, tables_dir), read_table(spark, tables_dir, "municipalities")
    )


def tag_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each activity code in the movements with its tourism activity and line count."""
    return classification.tag_activity(
        _movements(spark, tables_dir), read_table(spark, tables_dir, "tourism_activities")
    )


def tourism_jobs_by_activity_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tourism admissions, dismissals and balance per activity and month."""
    return labor.tourism_jobs_by_activity_month(
        _ledger(spark, tables_dir), read_table(spark, tables_dir, "tourism_activities")
    )


def tourism_jobs_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tourism balance per tourist region, activity and month."""
    return labor.tourism_jobs_by_region_month(
        _ledger(spark, tables_dir),
        read_table(spark, tables_dir, "municipalities"),
        read_table(spark, tables_dir, "tourism_activities"),
    )


def tourism_jobs_cube(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tourism jobs for every choice of the dashboard's filters, stored by month in place of an earlier cube."""
    out = out_dir or f"{storage_root(spark)}/tourism_jobs_cube"
    cube = tourism.tourism_jobs_cube(
        _ledger(spark, tables_dir), read_table(spark, tables_dir, "municipalities"), read_table(spark, tables_dir, "tourism_activities")
    )
    # Dealt by month, so that each month is one file.
    cube.repartition("competenciamov").write.mode("overwrite").partitionBy("competenciamov").parquet(out)
    return spark.read.schema(cube.schema).parquet(out).select(cube.columns)


def tourism_jobs_seasonally_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly tourism job balance per tourist region without its usual season."""
    return tourism.seasonally_adjusted(tourism_jobs_by_region_month(spark, tables_dir))


def final_balance_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Job balance per state and month as it will stand once late lines have arrived."""
    return tourism.final_balance_estimate(_ledger(spark, tables_dir))


def balance_by_section_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and balance per economic section and month."""
    return labor.balance_by_section_month(_ledger(spark, tables_dir), _hierarchy(spark, tables_dir))


def _monthly_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return net_balance_by_month_municipality(spark, tables_dir)


def running_employment_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative balance per municipality in month order."""
    return labor.running_employment_balance(_monthly_balance(spark, tables_dir))


def balance_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance against the previous month and the same month a year before."""
    return labor.balance_month_over_month(_monthly_balance(spark, tables_dir))


def top_municipalities_by_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest and 20 smallest monthly municipal balances."""
    return labor.top_municipalities_by_balance(_monthly_balance(spark, tables_dir))


def late_declarations_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """On-time, late and exclusion lines per month, and how late the late ones were."""
    return labor.late_declarations_by_month(_ledger(spark, tables_dir))


def excluded_movement_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exclusion line with the number of earlier lines it repeats."""
    return labor.excluded_movement_matches(_movements(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File lines delivered more than once, and whether the copies agree."""
    return labor.repeated_lines(_movements(spark, tables_dir))


def admissions_by_age_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions, dismissals and balance per month, age band and sex code."""
    return labor.admissions_by_age_sex(_ledger(spark, tables_dir))


def dismissal_reason_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each dismissal type per month and state."""
    return labor.dismissal_reason_share(_ledger(spark, tables_dir, domain.DISMISSAL_CODES), read_table(spark, tables_dir, "movement_types"))


def exclusion_rate_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of declared lines later excluded per municipality and year."""
    return labor.exclusion_rate_by_municipality(_ledger(spark, tables_dir))


def balance_by_establishment_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and balance per establishment size band, movement class and year."""
    return labor.balance_by_establishment_size(_ledger(spark, tables_dir))


def tourism_share_of_hiring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of tourism activities in hirings per municipality and year."""
    return labor.tourism_share_of_hiring(_ledger(spark, tables_dir, domain.ADMISSION_CODES), read_table(spark, tables_dir, "tourism_activities"))


def top_activities_by_hiring_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 activity subclasses with most net hirings in each month."""
    return labor.top_activities_by_hiring_month(_ledger(spark, tables_dir, domain.ADMISSION_CODES), _hierarchy(spark, tables_dir))


def top_hiring_occupations_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 occupations with most net hirings per municipality and year."""
    return labor.top_hiring_occupations_by_municipality(
        _ledger(spark, tables_dir, domain.ADMISSION_CODES), read_table(spark, tables_dir, "occupations")
    )


def pay_median_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and mean hiring pay per occupation and year."""
    return labor.pay_median_by_occupation(_ledger(spark, tables_dir, domain.ADMISSION_CODES))


def pay_by_tourism_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and mean hiring pay per tourism activity and year."""
    return labor.pay_by_tourism_activity(_ledger(spark, tables_dir, domain.ADMISSION_CODES), read_table(spark, tables_dir, "tourism_activities"))


def pay_quantiles_by_activity_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based pay quartiles and 90th percentile per subclass and year."""
    return labor.pay_quantiles_by_activity_approx(_ledger(spark, tables_dir, domain.ADMISSION_CODES))


def distinct_occupations_by_municipality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct hired occupations per municipality and year."""
    return labor.distinct_occupations_by_municipality_approx(_ledger(spark, tables_dir, domain.ADMISSION_CODES))


def pay_gap_adjusted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly pay of women against men at hiring, as it is and between people alike."""
    return pay_gap.pay_gap_adjusted(_movements(spark, tables_dir))


def average_pay_by_schooling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, count and exact total of hiring pay per schooling, sex and year."""
    return labor.average_pay_by_schooling(_ledger(spark, tables_dir, domain.ADMISSION_CODES))


def ledger_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined ledger lines, stored beside the valid lines and read back.

    One pass writes both: the checked ledger is partitioned by ``valida``, so the valid lines
    (``valida=true``) keep flowing to the fact and the failing ones (``valida=false``) form the
    quarantine table with their reasons.
    """
    checked = labor.with_quarantine_reasons(
        labor.tagged_lines(_movements(spark, tables_dir)).withColumn("_declared_sign", F.col("saldomovimentacao")),
        read_table(spark, tables_dir, "municipalities"),
    )
    signed = checked.withColumn(
        "saldomovimentacao", reverse_sign("saldomovimentacao", F.col("tipo") == "EXC")
    ).withColumn("valida", F.size("motivos") == 0)
    out = new_run_folder(spark, "ledger_quarantine")
    signed.select(*labor.LEDGER_COLUMNS, "motivos", "valida").write.partitionBy("valida").parquet(out)
    stored = spark.read.parquet(out)
    return stored.filter(~F.col("valida")).select("source_file", "line_no", "tipo", "motivos")


# --- classification ---------------------------------------------------------------------------


def activity_hierarchy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The activity classification flattened to one row per subclass."""
    return _hierarchy(spark, tables_dir)


def dimension_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and repeated join keys of the lookup tables."""
    t = _reader(spark, tables_dir)
    return classification.dimension_key_check(
        t("municipalities"), t("occupations"), t("movement_types"), t("tourism_activities"), t("activity_outline")
    )


# --- tax revenue workbooks --------------------------------------------------------------------


def _rows(spark: SparkSession, d: str) -> DataFrame:
    return read_table(spark, d, "workbook_rows")


def _activity_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_activity(_rows(spark, tables_dir), _hierarchy(spark, tables_dir))


def revenue_by_activity(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The banded activity revenue report repaired into one row per subclass and period."""
    return published(_activity_revenue(spark, tables_dir), "revenue_by_activity.csv", out_dir)


def _municipality_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue.revenue_by_municipality(_rows(spark, tables_dir), read_table(spark, tables_dir, "municipalities"))


def revenue_by_municipality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The municipality revenue crosstab as a long table with region attributes."""
    return published(_municipality_revenue(spark, tables_dir), "revenue_by_municipality.csv", out_dir)


def revenue_by_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tax revenue crosstab transposed to one row per period."""
    return revenue.revenue_by_tax(_rows(spark, tables_dir))


def tax_share_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and share of each tax per period over all workbooks."""
    return revenue.tax_share_by_month(_rows(spark, tables_dir))


def revenue_report_totals_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed totals against detail sums per workbook, sheet and period."""
    return revenue.revenue_report_totals_check(_rows(spark, tables_dir), _hierarchy(spark, tables_dir))


def revenue_by_region_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Municipal revenue per tourist region and month."""
    return revenue.revenue_by_region_month(_municipality_revenue(spark, tables_dir))


def tourism_revenue_by_activity_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and taxpayers of tourism activities per month."""
    return revenue.tourism_revenue_by_activity_month(
        _activity_revenue(spark, tables_dir), read_table(spark, tables_dir, "tourism_activities")
    )


def top_municipalities_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 municipalities with the highest yearly revenue per workbook."""
    return revenue.top_municipalities_by_revenue(_municipality_revenue(spark, tables_dir))


def revenue_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly municipal revenue against the same month a year earlier."""
    return revenue.revenue_year_over_year(_municipality_revenue(spark, tables_dir))


def revenue_unmatched_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue municipality names matching no home-state municipality."""
    return revenue.revenue_unmatched_municipalities(_municipality_revenue(spark, tables_dir))


def tourism_revenue_and_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tourism revenue beside the tourism net job balance, per activity and month."""
    rev = tourism_revenue_by_activity_month(spark, tables_dir).select(
        "atividade", F.col("data").try_cast("int").alias("mes"), "valor_total", "contribuintes"
    )
    jobs_ = tourism_jobs_by_activity_month(spark, tables_dir).select(
        "atividade", F.col("competenciamov").alias("mes"), "saldo"
    )
    return rev.join(jobs_, ["atividade", "mes"], "full").select("atividade", "mes", "valor_total", "contribuintes", "saldo")


def activity_report_from_parts(spark: SparkSession, files_dir: str, hierarchy: DataFrame, out_dir: str | None = None) -> DataFrame:
    """The activity revenue report from one long export in numbered part files below ``files_dir``."""
    return published(revenue.activity_report_from_lines(scan_parts(spark, files_dir), hierarchy), "activity_report_from_parts.csv", out_dir)


def load_tax_workbooks(spark: SparkSession, files_dir: str, hierarchy: DataFrame, municipalities: DataFrame, out_dir: str | None = None) -> DataFrame:
    """All three reports of every tax workbook below ``files_dir`` as one long table.

    The workbooks are decoded once. Each report is also written as its own file.
    """
    ensure_checkpoint_dir(spark)
    rows = scan_workbooks(spark, files_dir).withColumn("source", path_below(files_dir, F.col("source"))).checkpoint()
    by_activity = published(revenue.revenue_by_activity(rows, hierarchy), "revenue_by_activity.csv", out_dir)
    published(revenue.revenue_by_municipality(rows, municipalities), "revenue_by_municipality.csv", out_dir)
    published(revenue.revenue_by_tax(rows), "revenue_by_tax.csv", out_dir)
    return revenue.all_reports(rows, by_activity)


# --- provider registry ------------------------------------------------------------------------


def _registry(spark: SparkSession, tables_dir: str, run_date: _dt.date | None = None) -> DataFrame:
    return registry.provider_registry(
        read_table(spark, tables_dir, "providers"), read_table(spark, tables_dir, "municipalities"), run_date
    )


def provider_registry(spark: SparkSession, tables_dir: str, run_date: _dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """Cleaned home-state providers with their tourist region, stamped with ``run_date`` (today by default)."""
    return published(_registry(spark, tables_dir, run_date), "provider_registry.csv", out_dir)


def provider_registry_from_files(spark: SparkSession, files_dir: str, municipalities: DataFrame,
                                 run_date: _dt.date | None = None, out_dir: str | None = None) -> DataFrame:
    """The same registry from the delivered category files below ``files_dir``, one per category."""
    rows = scan_delimited(spark, files_dir, registry.PROVIDER_HEADERS)
    return published(registry.provider_registry(rows, municipalities, run_date), "provider_registry_from_files.csv", out_dir)


def provider_registry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers added, removed or changing status between dated deliveries."""
    return registry.provider_registry_changes(
        read_table(spark, tables_dir, "provider_snapshots"), read_table(spark, tables_dir, "municipalities")
    )


def provider_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows the home-state match drops, written to a review table and read back."""
    dropped = registry.provider_unmatched(
        read_table(spark, tables_dir, "providers"), read_table(spark, tables_dir, "municipalities")
    )
    out = new_run_folder(spark, "provider_review")
    dropped.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def provider_counts_by_region_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Providers and municipalities per region, category and status."""
    return registry.provider_counts_by_region_category(_registry(spark, tables_dir))


def provider_duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade names listed more than once per municipality, with their categories."""
    return registry.provider_duplicate_listings(_registry(spark, tables_dir))


def provider_status_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each registration status within each category."""
    return registry.provider_status_by_category(read_table(spark, tables_dir, "providers"))


def providers_and_jobs_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered providers beside the tourism job balance per municipality."""
    return registry.providers_and_jobs_by_municipality(
        _registry(spark, tables_dir),
        read_table(spark, tables_dir, "municipalities"),
        _ledger(spark, tables_dir),
        read_table(spark, tables_dir, "tourism_activities"),
    )


# --- well-being indicators and services survey -------------------------------------------------


def _wellbeing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wellbeing.wellbeing_by_region(
        read_table(spark, tables_dir, "indicators"), read_table(spark, tables_dir, "municipalities")
    )


def wellbeing_by_region(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Well-being indicators with the tourist region of their municipality."""
    return published(_wellbeing(spark, tables_dir), "wellbeing_by_region.csv", out_dir)


def wellbeing_region_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum and maximum of each indicator per region and year."""
    return wellbeing.wellbeing_region_summary(_wellbeing(spark, tables_dir))


def wellbeing_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change of each municipality's indicators between first and last survey year."""
    return wellbeing.wellbeing_change(read_table(spark, tables_dir, "indicators"))


def _services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return services.services_series(read_table(spark, tables_dir, "series_responses"))


def services_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """State and national services-survey responses aligned into one table."""
    return published(_services(spark, tables_dir), "services_series.csv", out_dir)


def services_series_from_files(spark: SparkSession, files_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same series from the saved responses below ``files_dir``, one JSON file per response."""
    return published(services.services_series(scan_series(spark, files_dir)), "services_series_from_files.csv", out_dir)


def services_index_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year growth of the services index per place, index type and month."""
    return services.services_index_yoy(_services(spark, tables_dir))


def services_state_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States ranked by the year-over-year services variation, with the nation."""
    return services.services_state_ranking(_services(spark, tables_dir))


def services_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unavailable services values per place, variable and year."""
    return services.services_series_gaps(_services(spark, tables_dir))


def provider_contact_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registry rows grouped into businesses through shared phones or e-mails."""
    return registry.provider_contact_components(read_table(spark, tables_dir, "providers"))


# --- streaming ---------------------------------------------------------------------------------


def _table_files(tables_dir: str, name: str) -> str:
    """A pattern for one table, stored as a file or as a folder of part files; streams take no plain file."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def movement_balance_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Monthly balance per municipality kept by a stream over the movement table's files.

    With the ``work_dir`` of an earlier run, the stream goes on where that one stopped.
    """
    return streams.movement_balance_stream(
        spark, _table_files(tables_dir, "movements"), work_dir or new_run_folder(spark, "movement_balance_stream")
    )


def ledger_stream_ingest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Ledger built by streaming ingest of the movement table's files (quarantine alongside).

    With the ``work_dir`` of an earlier run, the stream goes on where that one stopped.
    """
    ledger = streams.ledger_stream_ingest(
        spark, _table_files(tables_dir, "movements"), read_table(spark, tables_dir, "municipalities"),
        work_dir or new_run_folder(spark, "ledger_stream_ingest"),
    )
    return ledger.select("source_file", "line_no", "tipo", "competenciamov", "municipio", "saldomovimentacao", "tipomovimentacao")


# --- dashboard refresh ------------------------------------------------------------------------

# Dashboard outputs: file name -> rows.
DASHBOARD_OUTPUTS = {
    "cadastur": _registry,
    "cnae": _activity_revenue,
    "icms": _municipality_revenue,
    "imposto": revenue_by_tax,
    "ibeu_go": _wellbeing,
    "pms": _services,
}


def dashboard_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the six dashboard files under the headers the dashboard expects; lists what each column holds."""
    out_dir = out_dir or f"{storage_root(spark)}/dashboard"
    held = []
    for file, headers in dashboard.FILES.items():
        rows = DASHBOARD_OUTPUTS[file.removesuffix(".csv")](spark, tables_dir).select(*headers)
        held.append(dashboard.column_fill(published(rows, file, out_dir, list(headers.values())), file))
    return reduce(DataFrame.unionByName, held)


def dashboard_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refresh the registry, tax, well-being and services outputs of the dashboard.

    Each output is written as one ``;``-separated UTF-8 file with a header (replacing the
    previous one) under ``out_dir``, by default a new folder in the shared storage. Returns one
    row per output with its folder and the row count read back from the written file.
    """
    out_dir = out_dir or new_run_folder(spark, "dashboard")
    counts = []
    for name, job in DASHBOARD_OUTPUTS.items():
        path = f"{out_dir}/{name}"
        write_delimited(job(spark, tables_dir), path, single_file=True)
        # Counted as records, as these files are split across tasks even where fields hold line breaks; the first is the header.
        lines = F.coalesce(F.max("record") - 1, F.lit(0)).cast("long")
        counts.append(scan_records(spark, path).agg(lines.alias("linhas")).select(F.lit(name).alias("saida"), F.lit(path).alias("caminho"), "linhas"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def movement_column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls, distinct values and most frequent value of every movement column."""
    return labor.movement_column_profile(_movements(spark, tables_dir))


# Lookup keys the labour fact matches on.
LABOR_LOOKUP_KEYS = [
    "municipalities.cdibge6d", "occupations.codigo", "movement_types.codigo", "tourism_activities.codigo_cnae",
    "activity_outline.subclasse",
]


def labor_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  run_date: str | None = None, allow_fan_out: bool = True) -> DataFrame:
    """Refresh the labour side of the dashboard from one stored ledger.

    First the lookup keys are checked: the key report is written beside the outputs, and the
    load stops when a key it matches on repeats unless ``allow_fan_out`` (the fact keeps one row
    per matching listing by design, so fan-out is allowed by default). The ledger is then built
    once (its deduplication is the one wide shuffle) and written as the snapshot of
    ``run_date``; every output is computed from the stored snapshot, so the lineage is cut and no
    output repeats the deduplication. The fact is written as Parquet partitioned by month; the
    balances, which are small, as ``;``-separated dashboard files. Returns one row per output with
    its folder and row count read back from storage.
    """
    run_date = run_date or _today()
    out_dir = out_dir or new_run_folder(spark, "labor_refresh")
    t = _reader(spark, tables_dir)
    dimension_key_check(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/key_check")
    classification.require_unique_keys(spark.read.parquet(f"{out_dir}/key_check"), LABOR_LOOKUP_KEYS, allow_fan_out)
    # Sorted within each task's files so Parquet min/max statistics let month filters skip groups.
    ledger_rows = _ledger(spark, tables_dir).sortWithinPartitions("competenciamov", "municipio")
    write_snapshot(ledger_rows, f"{out_dir}/ledger", run_date)
    ledger = read_snapshot(spark, f"{out_dir}/ledger", run_date)
    fact = labor.labor_fact(
        labor.dealt_by_month(ledger), t("movement_types"), t("occupations"), t("municipalities"), t("activity_outline"),
    )
    fact.write.mode("overwrite").partitionBy("competenciamov").parquet(f"{out_dir}/fact")
    balances = {
        "saldo_municipio_mes": labor.net_balance_by_month_municipality(ledger, t("municipalities")),
        "saldo_regiao_mes": labor.net_balance_by_region_month(ledger, t("municipalities")),
        "turismo_atividade_mes": labor.tourism_jobs_by_activity_month(ledger, t("tourism_activities")),
        "turismo_regiao_mes": labor.tourism_jobs_by_region_month(ledger, t("municipalities"), t("tourism_activities")),
    }
    counts = [
        spark.read.parquet(f"{out_dir}/fact").groupBy().count()
        .select(F.lit("fato").alias("saida"), F.lit(f"{out_dir}/fact").alias("caminho"), F.col("count").alias("linhas"))
    ]
    for name, df in balances.items():
        path = f"{out_dir}/{name}"
        write_delimited(df, path, single_file=True)
        written = spark.read.options(**CSV_WRITE_OPTIONS).csv(path)
        counts.append(written.groupBy().count().select(F.lit(name).alias("saida"), F.lit(path).alias("caminho"), F.col("count").alias("linhas")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def balance_by_occupation_family_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admissions, dismissals and balance per occupation family and month."""
    return labor.balance_by_occupation_family_month(_ledger(spark, tables_dir), read_table(spark, tables_dir, "occupations"))
