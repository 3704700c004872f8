"""One entry point per job: ``job(spark, source) -> DataFrame``.

``source`` is a folder holding the tables ``payment_txns``, ``customers``
and ``products`` as Parquet.  Each entry point reads what it needs with the
declared schemas and returns the job's result lazily, except where the job
itself writes output.  Tables and exports are published under stable names in
the session's shared work folder; loads and streams write to a fresh folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import features
from ledgerlens.operators import prepare as prep
from ledgerlens.operators.isolation_forest import score_isolation_forest
from ledgerlens.operators.silhouette import sampled_points, silhouette_scores
from ledgerlens.operators.velocity import velocity_features as velocity
from ledgerlens.plans import (
    accounts, anomalies, backtest, dashboard, linked, models, recovery, refunds, related, reports, retention, segments,
    sketches)
from ledgerlens.sources import incremental
from ledgerlens.sources.landing import land_feed
from ledgerlens.streaming import anomaly_scoring, daily_revenue, zscore_alerts
from ledgerlens.session import fresh_folder
from ledgerlens.sources import sinks
from ledgerlens.sources.publish import current_version, publish, published_root
from ledgerlens.sources.schemas import TRANSACTIONS
from ledgerlens.sources.sinks import write_parquet
from ledgerlens.sources.tables import conform, load_csv_tables, load_tables, read_csv, read_table


def _txns(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "payment_txns")


def _export(spark: SparkSession, name: str, exports: dict[str, DataFrame]) -> str:
    """Publish headed CSV folders together as the new version of ``name``; returns the version's folder."""
    def write(path: str) -> None:
        for part, df in exports.items():
            sinks.write_csv(df, f"{path}/{part}")

    return publish(spark, published_root(spark, name), write)


# ------------------------------------------------------------ reports

def revenue_by_category(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.revenue_by_category(t.txns, t.products)


def monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    return reports.monthly_revenue(_txns(spark, source))


def top_customers(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.top_customers(t.txns, t.customers, n=20)


def payment_method_performance(spark: SparkSession, source: str) -> DataFrame:
    return reports.payment_method_performance(_txns(spark, source))


def zscore_outliers(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.zscore_outliers(t.txns, t.products, threshold=3.0, n=50)


def revenue_by_country(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.revenue_by_country(t.txns, t.customers)


def merchant_performance(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.merchant_performance(t.txns, t.products)


def tier_breakdown(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return reports.tier_breakdown(t.txns, t.customers)


def weekday_patterns(spark: SparkSession, source: str) -> DataFrame:
    return reports.weekday_patterns(_txns(spark, source))


def unsuccessful_transactions(spark: SparkSession, source: str) -> DataFrame:
    return reports.unsuccessful_transactions(_txns(spark, source))


# ------------------------------------------------------------ preparation

def read_payment_txns(spark: SparkSession, source: str) -> DataFrame:
    return _txns(spark, source)


def dedupe_transactions(spark: SparkSession, source: str) -> DataFrame:
    return prep.dedupe_transactions(_txns(spark, source))


def clip_prices(spark: SparkSession, source: str) -> DataFrame:
    return prep.clip_prices(read_table(spark, source, "products"))


def enrich_transactions(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return prep.enrich_transactions(t.txns, t.products)


def add_calendar(spark: SparkSession, source: str) -> DataFrame:
    tx = prep.unique_transactions(_txns(spark, source), "transaction_date")
    return prep.add_calendar(tx).select("transaction_id", "transaction_date", "year", "month", "day_of_week")


def format_ids(spark: SparkSession, source: str) -> DataFrame:
    return prep.format_ids(read_table(spark, source, "customers"), prefix="C", width=5)


def inject_value_spikes(spark: SparkSession, source: str) -> DataFrame:
    return prep.inject_value_spikes(_txns(spark, source), rate=0.03, seed=42)


def inject_rapid_repeats(spark: SparkSession, source: str) -> DataFrame:
    return prep.inject_rapid_repeats(_txns(spark, source), rate=0.03, rows=20, seed=42)


def quarantine_invalid_transactions_view(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return prep.quarantine_invalid_transactions(t.txns, t.customers, t.products)


def dataset_summary(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return prep.dataset_summary(t.txns, t.customers, t.products)


def quarantine_invalid_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Write the quarantined transactions to their own table and return that table."""
    target = fresh_folder(spark, "quarantine")
    write_parquet(quarantine_invalid_transactions_view(spark, source), target)
    return spark.read.parquet(target)


def prepare_transactions(spark: SparkSession, source: str) -> DataFrame:
    """Write the prepared analysis table and return it as read back."""
    t = load_tables(spark, source)
    prepared = prep.prepare_transactions(t.txns, t.products)
    target = publish(spark, published_root(spark, "transactions"), lambda path: write_parquet(prepared, path))
    return conform(spark.read.parquet(target), TRANSACTIONS)


def register_views(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return sinks.register_views(spark, {"transactions": t.txns, "customers": t.customers, "products": t.products})


def csv_round_trip(spark: SparkSession, source: str) -> DataFrame:
    """Write products as headed CSV into a fresh folder and read it back with the declared schema."""
    target = fresh_folder(spark, "products-csv")
    sinks.write_csv(read_table(spark, source, "products"), target)
    return read_csv(spark, target, "products")


def write_base_tables(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    tables = {
        "products": prep.clip_prices(t.products),
        "customers": t.customers,
        "transactions": prep.prepare_transactions(t.txns, t.products),
    }
    counts = []
    publish(spark, published_root(spark, "base_tables"), lambda path: counts.append(
        sinks.write_base_tables(spark, tables, path, partition_by={"transactions": ["year"]})))
    return counts[0]


def profile_csv_tables(spark: SparkSession, source: str) -> DataFrame:
    """Write the three tables as headed CSV, load them from there and profile every column."""
    folder = fresh_folder(spark, "csv-tables")
    for name in ("products", "customers", "payment_txns"):
        sinks.write_csv(read_table(spark, source, name), f"{folder}/{name}")
    loaded = load_csv_tables(spark, folder)
    return (prep.column_profile(loaded.products, "products")
            .unionAll(prep.column_profile(loaded.customers, "customers"))
            .unionAll(prep.column_profile(loaded.txns, "payment_txns")))


def clean_customers(spark: SparkSession, source: str) -> DataFrame:
    """Customers with one spelling per country, published as a table."""
    cleaned = retention.clean_customers(read_table(spark, source, "customers"))
    path = publish(spark, published_root(spark, "clean_customers"), lambda path: write_parquet(cleaned, path))
    return spark.read.schema(cleaned.schema).parquet(path)


# ------------------------------------------------------------ features and stand-in models

def customer_baselines(spark: SparkSession, source: str) -> DataFrame:
    return features.customer_baselines(_txns(spark, source))


def anomaly_features(spark: SparkSession, source: str) -> DataFrame:
    return features.anomaly_features(_txns(spark, source))


def standardize_features(spark: SparkSession, source: str) -> DataFrame:
    feats = features.anomaly_features(_txns(spark, source)).persist()
    cols = features.DETECTOR_FEATURES
    return features.standardize(feats, cols).select("transaction_id", *[f"{c}_z" for c in cols])


def flag_anomalies(spark: SparkSession, source: str) -> DataFrame:
    return anomalies.stand_in_flags(_txns(spark, source)).select(
        "transaction_id", "anomaly_raw_score", "anomaly_score", "is_anomaly")


def detection_metrics(spark: SparkSession, source: str) -> DataFrame:
    return anomalies.detection_metrics(anomalies.stand_in_flags(_txns(spark, source)))


def anomaly_results(spark: SparkSession, source: str) -> DataFrame:
    """The anomaly export on the stand-in score, published as headed CSV."""
    t = load_tables(spark, source)
    results = models.reliable(anomalies.describe(anomalies.stand_in_flags(t.txns, *anomalies.DESCRIBED), t.products), "anomaly-results")
    _export(spark, "anomaly_results", {"anomaly_results": results})
    return results


def score_histogram(spark: SparkSession, source: str) -> DataFrame:
    return anomalies.score_histogram(anomalies.stand_in_flags(_txns(spark, source)))


def anomaly_map(spark: SparkSession, source: str) -> DataFrame:
    return anomalies.anomaly_map(anomalies.stand_in_flags(_txns(spark, source)))


def amount_quantile(spark: SparkSession, source: str) -> DataFrame:
    return anomalies.amount_quantile(spark, _txns(spark, source), q=0.99)


def anomaly_heatmap(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return dashboard.anomaly_heatmap(anomalies.describe(anomalies.stand_in_flags(t.txns, *anomalies.DESCRIBED), t.products))


def rfm_features(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return features.rfm_features(t.txns, t.customers, t.products)


def _stand_in_segments(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    rfm = features.rfm_features(t.txns, t.customers, t.products)
    return segments.customer_segments(segments.stand_in_clusters(rfm).persist())


def rank_clusters(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    rfm = segments.stand_in_clusters(features.rfm_features(t.txns, t.customers, t.products))
    return segments.rank_clusters(rfm).select("customer_id", "raw_cluster", "cluster")


def label_segments(spark: SparkSession, source: str) -> DataFrame:
    return _stand_in_segments(spark, source).select("customer_id", "cluster", "segment")


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """The segment export on the stand-in clustering, written as headed CSV."""
    out = models.reliable(_stand_in_segments(spark, source), "customer-segments")
    _export(spark, "customer_segments", {"customer_segments": out})
    return out


def segment_summary(spark: SparkSession, source: str) -> DataFrame:
    return segments.segment_summary(_stand_in_segments(spark, source))


def segment_sizes(spark: SparkSession, source: str) -> DataFrame:
    return segments.segment_sizes(_stand_in_segments(spark, source))


def segment_scatter(spark: SparkSession, source: str) -> DataFrame:
    return segments.segment_scatter(_stand_in_segments(spark, source))


def segment_avg_order(spark: SparkSession, source: str) -> DataFrame:
    return segments.segment_avg_order(_stand_in_segments(spark, source))


def segment_bubbles(spark: SparkSession, source: str) -> DataFrame:
    return segments.segment_bubbles(_stand_in_segments(spark, source))


def segment_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    return segments.segment_revenue_share(_stand_in_segments(spark, source))


# ------------------------------------------------------------ dashboard and feed health

def volume_over_time(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.volume_over_time(_txns(spark, source))


def revenue_by_category_country(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return dashboard.revenue_by_category_country(t.txns, t.products, t.customers)


def yoy_growth(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.yoy_growth(reports.monthly_revenue(_txns(spark, source)))


def late_arrival_summary(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.late_arrival_summary(_txns(spark, source))


def same_day_bursts(spark: SparkSession, source: str) -> DataFrame:
    return dashboard.same_day_bursts(_txns(spark, source), min_count=5)


# ------------------------------------------------------------ models

def isolation_forest_fit(spark: SparkSession, source: str) -> DataFrame:
    """The fitted 200-tree forest as a node table (tree, node, split or leaf path length)."""
    scaled = models.scaled_detector_features(_txns(spark, source))
    return models.fit_detector(scaled).nodes_frame(spark)


def isolation_forest_score(spark: SparkSession, source: str) -> DataFrame:
    scaled = models.scaled_detector_features(_txns(spark, source))
    forest = models.fit_detector(scaled)
    return score_isolation_forest(scaled, forest).select("transaction_id", "anomaly_raw_score")


def detect_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Score, flag and export every completed transaction; the metrics row is written beside it."""
    t = load_tables(spark, source)
    results, metrics = models.detect_anomalies(t.txns, t.products)
    results = models.reliable(results, "anomaly-results")
    _export(spark, "detected_anomalies", {"anomaly_results": results, "detection_metrics": metrics})
    return results


def velocity_features(spark: SparkSession, source: str) -> DataFrame:
    """Every transaction with what its customer did in the day and the 30 days before."""
    return velocity(_txns(spark, source))


def backtest_detector(spark: SparkSession, source: str) -> DataFrame:
    """How well the anomaly detector does, month by month, on transactions it hasn't seen."""
    return backtest.backtest_detector(_txns(spark, source))


def related_products(spark: SparkSession, source: str) -> DataFrame:
    """The ten products most often bought by the buyers of each product."""
    return related.related_products(_txns(spark, source), read_table(spark, source, "products"), n=10)


def anomaly_rate_over_time(spark: SparkSession, source: str) -> DataFrame:
    """Daily flagged share of completed transactions under the fitted Isolation Forest."""
    found = models.detect(_txns(spark, source), carry=("transaction_date",))
    return dashboard.anomaly_rate_over_time(found.flagged)


def kmeans_cluster(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return models.kmeans_clusters(t.txns, t.customers, t.products, k=3, restarts=10, seed=42)


def select_k(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    points = models.scaled_rfm_points(t.txns, t.customers, t.products)
    ks = list(range(2, 8))
    fitted = models.fit_all_k(points, ks, restarts=10, seed=42)
    return models.score_ks(models.label_with_models(points, fitted), ks)


def _stand_in_points(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    rfm = features.rfm_features(t.txns, t.customers, t.products)
    scaled = features.standardize(rfm, features.RFM_FEATURES)
    return segments.stand_in_clusters(scaled).persist()


def silhouette_score(spark: SparkSession, source: str) -> DataFrame:
    """Exact mean silhouette of the stand-in clustering (frequency mod 7) over all customers."""
    scores = silhouette_scores(_stand_in_points(spark, source), "customer_id",
                               [f"{c}_z" for c in features.RFM_FEATURES], ["raw_cluster"])
    return scores.select("n_points", "n_clusters", "silhouette")


def sampled_silhouette(spark: SparkSession, source: str) -> DataFrame:
    """Silhouette of the stand-in clustering estimated on a seeded 20% sample of customers."""
    points = _stand_in_points(spark, source)
    fraction = 0.2
    scores = silhouette_scores(sampled_points(points, "customer_id", fraction, seed=42), "customer_id",
                               [f"{c}_z" for c in features.RFM_FEATURES], ["raw_cluster"])
    total = points.agg(F.count(F.lit(1)).cast("bigint").alias("n_customers"))
    return scores.crossJoin(total).select("n_customers", F.col("n_points").alias("n_sampled"), "n_clusters",
                                          F.lit(fraction).alias("sample_fraction"), "silhouette")


def segment_customers(spark: SparkSession, source: str) -> DataFrame:
    """Segment buying customers; writes the export, the per-k silhouettes and the summary."""
    t = load_tables(spark, source)
    seg = models.segment(t.txns, t.customers, t.products)
    out = models.reliable(seg.segments, "customer-segments")
    _export(spark, "segmentation", {"customer_segments": out, "silhouette_by_k": seg.k_scores,
                                    "segment_summary": segments.segment_summary(out)})
    return out


def dashboard_extract(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    found = models.detect(t.txns)
    seg = models.segment(t.txns, t.customers, t.products)
    extract = models.reliable(models.dashboard_extract(found.flagged, seg.segments, t.products), "dashboard-extract")
    _export(spark, "dashboard_extract", {"dashboard_extract": extract})
    return extract


def run_analytics_exports(spark: SparkSession, source: str) -> DataFrame:
    """Load once, fit both models once, publish the three exports together.

    Returns one row per export: its name, folder and row count.
    """
    t = load_tables(spark, source)
    found = models.detect(t.txns)
    seg = models.segment(t.txns, t.customers, t.products)
    exports = {
        "anomaly_results": anomalies.describe(found.flagged, t.products),
        "customer_segments": seg.segments,
        "dashboard_extract": models.dashboard_extract(found.flagged, seg.segments, t.products),
    }
    target = _export(spark, "analytics", exports)
    rows = [(name, f"{target}/{name}", read_csv_rows(spark, f"{target}/{name}")) for name in exports]
    return spark.createDataFrame(rows, "export string, path string, row_count bigint")


def read_csv_rows(spark: SparkSession, path: str) -> int:
    return spark.read.options(**sinks.CSV_READ_OPTIONS).csv(path).count()


REPORTS = (revenue_by_category, monthly_revenue, top_customers, payment_method_performance, zscore_outliers,
           revenue_by_country, merchant_performance, tier_breakdown, weekday_patterns, unsuccessful_transactions)


def publish_reports(spark: SparkSession, source: str) -> DataFrame:
    """Publish the ten business reports together as headed CSV; returns every number a reader then finds."""
    made = {report.__name__: report(spark, source) for report in REPORTS}
    root = published_root(spark, "reports")

    def write(path: str) -> None:
        for name, report in made.items():  # a report has at most some hundred rows: one file keeps their order
            sinks.write_csv(report, f"{path}/{name}", single_file=True)

    publish(spark, root, write)
    return reports.published_measures(spark, current_version(spark, root), {n: r.schema for n, r in made.items()})


def customer_retention(spark: SparkSession, source: str) -> DataFrame:
    return retention.customer_retention(_txns(spark, source))


def merchant_settlement(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return refunds.merchant_settlement(t.txns, read_table(spark, source, "refunds"), t.products)


def refund_latency(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return refunds.refund_latency(read_table(spark, source, "refunds"), t.txns, t.products)


def reconcile_refunds(spark: SparkSession, source: str) -> DataFrame:
    """Purchases and refunds that don't agree, each with its first issue."""
    return refunds.reconcile_refunds(_txns(spark, source), read_table(spark, source, "refunds"))


def failed_payment_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Failed payments made good within a week, per payment method."""
    return recovery.failed_payment_recovery(_txns(spark, source))


def customer_history(spark: SparkSession, source: str) -> DataFrame:
    """Publish the history of account types and tiers as a table and read it back."""
    history = accounts.customer_history(read_table(spark, source, "account_changes"))
    path = publish(spark, published_root(spark, "customer_history"), lambda folder: write_parquet(history, folder))
    return spark.read.schema(history.schema).parquet(path)


def purchase_account_state(spark: SparkSession, source: str) -> DataFrame:
    """Every transaction with its customer's account type and tier on that day."""
    return accounts.purchase_account_state(_txns(spark, source), read_table(spark, source, "account_changes"))


def linked_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Groups of accounts that share payment cards, to be reviewed as one case."""
    return linked.linked_accounts(read_table(spark, source, "saved_cards"), _txns(spark, source))


# ------------------------------------------------------------ sketches, loads and streams

def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return sketches.approx_amount_quantiles(_txns(spark, source))


def approx_unique_customers_by_country(spark: SparkSession, source: str) -> DataFrame:
    t = load_tables(spark, source)
    return sketches.approx_unique_customers_by_country(t.txns, t.customers)


def incremental_transaction_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the feed by 180-day arrival windows: stop after two, resume, replay one, read the target."""
    feed = _txns(spark, source)
    target = fresh_folder(spark, "keyed-transactions")
    first = incremental.incremental_load(spark, feed, target, window_days=180, max_batches=2)
    incremental.incremental_load(spark, feed, target, window_days=180)
    if first:
        incremental.load_window(spark, feed, target, first[-1], 180 * incremental.DAY_SECONDS)
    return incremental.read_loaded(spark, target)


def _streamed(spark: SparkSession, feed: DataFrame, label: str, run: Callable[[str, str, str], DataFrame]) -> DataFrame:
    """Land the feed window by window, run the stream after each window, and return its last result."""
    landing, out = fresh_folder(spark, f"{label}-landing"), fresh_folder(spark, label)
    for _ in land_feed(feed, landing, window_days=180):
        result = run(landing, f"{out}/result", f"{out}/checkpoint")
    return result


def streaming_daily_revenue(spark: SparkSession, source: str) -> DataFrame:
    return _streamed(spark, _txns(spark, source), "daily-revenue", partial(daily_revenue.run_daily_revenue, spark))


def streaming_zscore_alerts(spark: SparkSession, source: str) -> DataFrame:
    return _streamed(spark, _txns(spark, source), "zscore-alerts", partial(zscore_alerts.run_zscore_alerts, spark))


def streaming_anomaly_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Fit on the first half of arrivals (by median ingestion time), then stream and score the rest."""
    feed = _txns(spark, source)
    cutoff = feed.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5, 10000)).first()[0]
    arrived = F.unix_micros("ingested_at") < F.lit(cutoff)
    detector = anomaly_scoring.fit_streaming_detector(feed.where(arrived))
    return _streamed(spark, feed.where(~arrived), "anomaly-scoring",
                     partial(anomaly_scoring.run_anomaly_scoring, spark, detector))
