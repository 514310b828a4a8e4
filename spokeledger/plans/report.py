"""The daily city report: rides, revenue, gateways, riders and fleet per day and city."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokeledger.plans.cities import get_city_labels
from spokeledger.plans.ledger import KEY, build_ledger
from spokeledger.plans.runs import ReportRun
from spokeledger.plans.sections import ALL_REPORT_SECTIONS, Section

REPORT_COLUMNS = (
    "run_time",
    "day",
    "city_id",
    "city_name",
    "rides",
    "rides_per_vehicle",
    "revenue_per_vehicle",
    "revenue_per_ride",
    "bonus",
    "revenue",
    "revenue_less_bonus",
    "subscription_revenue",
    "revenue_with_subscriptions",
    "revenue_to_date",
    "revenue_less_bonus_to_date",
    "gateway_a_net",
    "gateway_a_to_date",
    "gateway_b_net",
    "gateway_b_to_date",
    "gateways_to_date",
    "active_vehicles",
    "new_riders",
    "riders_to_date",
    "ride_minutes",
    "minutes_per_ride",
    "first_day_riders",
    "first_day_rides",
    "conversion_pct",
    "rides_per_first_day_rider",
)


def build_report_sections(run: ReportRun, *sections: Section) -> DataFrame:
    """Compute the metrics of the given sections per day of the run's period and city ID."""
    facts = {fact for section in sections for fact in section.facts}
    running_measures = sorted(
        {measure for section in sections for measure in section.running}
    )
    metric_exprs = [
        f"{sql} AS {name}"
        for section in sections
        for name, sql in section.figures.items()
    ]
    return build_ledger(run, facts, running_measures).selectExpr(*KEY, *metric_exprs)


def build_city_report(
    run: ReportRun, city_labels: DataFrame | None = None
) -> DataFrame:
    """Build the report with all ``REPORT_COLUMNS`` for each day and row of ``city_labels``.

    ``city_labels`` defaults to the result of ``get_city_labels``. Active vehicles are available
    only for the run day, so per-vehicle metrics are null on other days.
    """
    if city_labels is None:
        city_labels = get_city_labels(run.tables["cities"])
    return (
        build_report_sections(run, *ALL_REPORT_SECTIONS)
        .join(city_labels, "city_id")
        .withColumn("run_time", lit(run.run_time.isoformat(" ", "seconds")))
        .select(*REPORT_COLUMNS)
    )
