"""Reference SQL (DuckDB dialect) stating what the dashboard files hold."""

from observa.plans.dashboard import FILES
from observa.plans.indicators_sql import SERVICES_SERIES_SQL, WELLBEING_BY_REGION_SQL
from observa.plans.registry_sql import PROVIDER_REGISTRY_SQL
from observa.plans.revenue_sql import REVENUE_BY_ACTIVITY_SQL, REVENUE_BY_MUNICIPALITY_SQL, REVENUE_BY_TAX_SQL

_ROWS = {
    "cadastur.csv": PROVIDER_REGISTRY_SQL, "cnae.csv": REVENUE_BY_ACTIVITY_SQL, "icms.csv": REVENUE_BY_MUNICIPALITY_SQL,
    "imposto.csv": REVENUE_BY_TAX_SQL, "ibeu_go.csv": WELLBEING_BY_REGION_SQL, "pms.csv": SERVICES_SERIES_SQL,
}

DASHBOARD_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{file}' AS arquivo, {k} AS posicao, '{header}' AS coluna, count(*) AS linhas, "
    f"count(nullif(CAST({column} AS VARCHAR), '')) AS preenchidas FROM ({_ROWS[file]})"
    for file, headers in FILES.items()
    for k, (column, header) in enumerate(headers.items(), 1)
)
