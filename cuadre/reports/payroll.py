"""Aggregate workforce metrics from pseudonymized payslips, with no employee-level output."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count_if,
    create_map,
    explode,
    isnull,
    lag,
    lead,
    sort_array,
    when,
)

from cuadre.functions.documents import in_category
from cuadre.functions.money import sum_or_zero
from cuadre.functions.privacy import Pseudonymizer
from cuadre.operators.quantiles import compute_exact_quantiles
from cuadre.scratch import checkpoint
from cuadre.vocabulary import PAYROLL


def payroll_turnover(classified: DataFrame, salt: str) -> DataFrame:
    """Compute headcount, hires, rehires, departures and median pay per payroll month.

    Each month is compared with the previous month that had payroll, so gaps do not count as
    departures. Payslips without an id cannot be attributed to an employee and are excluded;
    ``salt`` is needed to compute the pseudonym that marks them.
    """
    missing_id_pseudonym = Pseudonymizer(classified.sparkSession, salt).of_missing()
    monthly_pay = checkpoint(
        classified.filter(
            in_category(PAYROLL) & (col("nit_receptor") != missing_id_pseudonym)
        )
        .groupBy("nit_receptor", "periodo")
        .agg(sum_or_zero("total").cast("double").alias("pay"))
    )
    payroll_months = monthly_pay.agg(sort_array(collect_set("periodo"))).scalar()
    run_number = array_position(payroll_months, col("periodo"))

    employee_window = Window.partitionBy("nit_receptor").orderBy("run")
    run_gaps = monthly_pay.withColumn("run", run_number).select(
        "run",
        (col("run") - lag("run").over(employee_window)).alias("since"),
        (lead("run").over(employee_window) - col("run")).alias("until"),
    )
    hire = when(isnull("since"), "joined").when(col("since") > 1, "returned")
    departure = when(~col("until").eqNullSafe(1), "departed")
    events = create_map("run", hire, col("run") + 1, departure)
    event_types = ("joined", "returned", "departed")
    turnover = (
        run_gaps.select(explode(events).alias("run", "move"))
        .groupBy("run")
        .agg(*(count_if(col("move") == event).alias(event) for event in event_types))
    )
    return (
        compute_exact_quantiles(
            monthly_pay, ["periodo"], col("pay"), {"median_pay": 0.5}
        )
        .withColumn("run", run_number)
        .join(turnover, "run")
        .select("periodo", col("n").alias("employees"), *event_types, "median_pay")
    )
