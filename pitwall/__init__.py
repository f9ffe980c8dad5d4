"""pitwall: a championship-results lakehouse on stock Apache Spark.

Raw feeds (circuits, races, constructors, drivers, results, sprints and a
nationality-to-region lookup) are landed as files, loaded into a bronze layer
with lineage, cleaned into one-row-per-key silver tables, modelled as a gold
star schema and turned into season standings, comparisons, career histories
and data-quality audits.

Every transform is a ``DataFrame -> DataFrame`` function built from Spark's
own operators, so Catalyst plans, prunes and pushes filters through the whole
chain; only the I/O layer and the refresh entry point trigger actions.
"""

__version__ = "0.1.0"
