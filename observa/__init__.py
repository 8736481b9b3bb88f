"""observa: Spark-native jobs that turn public labour, tourism-registry and tax-revenue data into
analysis-ready tables for a tourism observatory dashboard.

Everything is a DataFrame transformation planned by Catalyst: column functions live in
``observa.functions``, reusable relational and reshaping operators in ``observa.operators``, readers
and writers in ``observa.sources``, the domain jobs in ``observa.plans`` and the streaming jobs in
``observa.streaming``. ``observa.jobs`` wires each job to a folder of Parquet tables.
"""

__version__ = "0.1.0"
