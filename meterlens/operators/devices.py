"""Resolve timer assignments by date and group customers by shared meters or timers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.operators.components import connected_components
from meterlens.operators.joins import join_lookup, union_all
from meterlens.sources.scratch import checkpoint


def with_timer_customer(timer_days: DataFrame, timer_links: DataFrame) -> DataFrame:
    """Add the assigned ``customer_id`` to each ``(timer_id, local_date)`` row, or null if none.

    If several links cover a date, the latest start date takes priority, then the lowest customer
    id. The top-priority link of each period is exploded over the timer's recorded date range, which
    replaces a range join with an aggregation and an equi-join.
    """
    timer_days = checkpoint(timer_days)
    date_ranges = timer_days.groupBy("timer_id").agg(
        F.min("local_date").alias("first"), F.max("local_date").alias("last")
    )
    links = timer_links.filter(F.col("id").isNotNull()).withColumnRenamed(
        "id_nodo", "timer_id"
    )
    start = F.greatest("fecha_desde", "first")
    end = F.least("fecha_hasta", "last")
    # Rank by start date descending (nulls last), then by customer id ascending.
    priority = F.struct("fecha_desde", F.bitwise_not("id"), "id")
    assignments = (
        join_lookup(links, date_ranges, "timer_id")
        .filter(start <= end)
        .groupBy("timer_id", start.alias("start"), end.alias("end"))
        .agg(F.max(priority).alias("claim"))
        .withColumn("local_date", F.explode(F.sequence("start", "end")))
        .groupBy("timer_id", "local_date")
        .agg(F.max("claim")["id"].alias("customer_id"))
    )
    return timer_days.join(assignments, ["timer_id", "local_date"], "left")


def group_customers_by_shared_devices(
    meter_links: DataFrame, timer_links: DataFrame
) -> DataFrame:
    """Group customers that are transitively connected by shared devices.

    Returns ``(customer_id, group_id, group_size)``, where ``group_id`` is the lowest customer id in
    the group. Each customer is linked only to the device's lowest customer id, which keeps the edge
    count linear in the number of customers per device.
    """
    meters = meter_links.select(
        "customer_id", F.concat(F.lit("meter "), "meter_id").alias("device")
    )
    timers = timer_links.select(
        F.col("id").alias("customer_id"),
        F.concat(F.lit("timer "), "id_nodo").alias("device"),
    )
    device_links = union_all([meters, timers]).filter(F.col("customer_id").isNotNull())
    shared_devices = (
        device_links.groupBy("device")
        .agg(F.min("customer_id").alias("low"), F.max("customer_id").alias("highest"))
        .filter(F.col("low") < F.col("highest"))
    )
    edges = join_lookup(device_links, shared_devices.select("device", "low"), "device")
    roots = connected_components(edges.select("customer_id", "low"))
    members = checkpoint(
        device_links.select("customer_id", F.col("customer_id").alias("group_id"))
        .union(roots)
        .groupBy("customer_id")
        .agg(F.min("group_id").alias("group_id"))
    )
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_lookup(members, sizes, "group_id").select(
        "customer_id", "group_id", "group_size"
    )
