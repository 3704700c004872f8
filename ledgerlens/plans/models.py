"""The two models end to end: anomaly detection and customer segmentation.

Detection: completed transactions get customer-baseline features, scaled
to unit population variance; an Isolation Forest is fitted on a bounded
seeded pool and scores every row; the lowest 3% of scores (exact
interpolated quantile) are flagged.  Segmentation: RFM features per buying
customer, scaled the same way, are clustered by K-Means for each candidate
k with restarts; the exact mean Euclidean silhouette picks k, and clusters
are renumbered and named by mean spend.

Intermediate tables that several passes reuse are checkpointed to the
shared work folder, which cuts their lineage and survives executor loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.features import (DETECTOR_FEATURES, RFM_FEATURES, anomaly_features, rfm_features,
                                           standardize)
from ledgerlens.operators.isolation_forest import (IsolationForestModel, fit_isolation_forest,
                                                   score_isolation_forest)
from ledgerlens.operators.joins import bounded_broadcast, hot_keys_from_counts, salted_join
from ledgerlens.operators.kmeans import assign_clusters, kmeans_restarts
from ledgerlens.operators.prepare import add_calendar, clip_prices
from ledgerlens.operators.silhouette import sampled_points, silhouette_scores
from ledgerlens.plans.anomalies import describe, detection_metrics, flag_anomalies
from ledgerlens.plans.segments import customer_segments, segment_summary
from ledgerlens.session import fresh_folder
from ledgerlens.sources.schemas import TRANSACTIONS

Z = "_z"


def reliable(df: DataFrame, label: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared work folder and read it back.

    This cuts the lineage in one computation (an RDD checkpoint would
    compute the input twice unless cached), and a lost executor's share is
    re-read from the table instead of recomputed from the feed.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


# ------------------------------------------------------------ anomaly detection

@dataclass
class Detection:
    scaled: DataFrame
    model: IsolationForestModel
    flagged: DataFrame


DESCRIPTIVE = ("product_id", "payment_method", "transaction_date")


def scaled_detector_features(txns: DataFrame, carry: tuple[str, ...] = DESCRIPTIVE) -> DataFrame:
    """Completed rows with raw features, the ``carry`` columns and ``<feature>_z`` columns (checkpointed)."""
    feats = anomaly_features(txns, *carry).persist()
    scaled = reliable(standardize(feats, DETECTOR_FEATURES), "detector-features")
    feats.unpersist()
    return scaled


def fit_detector(scaled: DataFrame, n_estimators: int = 200, max_samples: int = 256,
                 seed: int = 42) -> IsolationForestModel:
    return fit_isolation_forest(scaled, [f"{c}{Z}" for c in DETECTOR_FEATURES], "transaction_id",
                                n_estimators, max_samples, seed)


def detect(txns: DataFrame, n_estimators: int = 200, max_samples: int = 256, seed: int = 42,
           contamination: float = 0.03, carry: tuple[str, ...] = DESCRIPTIVE) -> Detection:
    scaled = scaled_detector_features(txns, carry)
    model = fit_detector(scaled, n_estimators, max_samples, seed)
    scored = reliable(score_isolation_forest(scaled, model).drop(*[f"{c}{Z}" for c in DETECTOR_FEATURES]),
                       "scored")
    return Detection(scaled, model, flag_anomalies(scored, contamination))


def detect_anomalies(txns: DataFrame, products: DataFrame, **params) -> tuple[DataFrame, DataFrame]:
    """The anomaly export (every completed transaction, scored and flagged) and its metrics row."""
    found = detect(txns, **params)
    return describe(found.flagged, products), detection_metrics(found.flagged)


# ------------------------------------------------------------ segmentation

@dataclass
class Segmentation:
    points: DataFrame
    k_scores: DataFrame
    chosen_k: int
    segments: DataFrame


RFM_Z = [f"{c}{Z}" for c in RFM_FEATURES]


def scaled_rfm_points(txns: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """RFM rows with their scaled ``<feature>_z`` columns (materialised in the work folder)."""
    rfm = rfm_features(txns, customers, products).persist()
    scaled = reliable(standardize(rfm, RFM_FEATURES), "rfm-features")
    rfm.unpersist()
    return scaled


def fit_all_k(points: DataFrame, ks, restarts: int = 10, seed: int = 42) -> dict:
    return kmeans_restarts(points, RFM_Z, list(ks), restarts, seed, key="customer_id")


def label_with_models(points: DataFrame, fitted: dict) -> DataFrame:
    """Add ``_k<k>`` cluster columns, one per fitted k."""
    return assign_clusters(points, RFM_Z, fitted)


def score_ks(labelled: DataFrame, ks: list[int], sample_fraction: float | None = None, seed: int = 42) -> DataFrame:
    """Rows (k, silhouette, chosen): highest silhouette wins, ties to the smaller k."""
    pts = labelled if sample_fraction is None else sampled_points(labelled, "customer_id", sample_fraction, seed)
    scores = silhouette_scores(pts, "customer_id", RFM_Z, [f"_k{k}" for k in ks])
    rows = {int(r["label"][2:]): r["silhouette"] for r in scores.collect()}  # one row per k
    ranked = sorted(ks, key=lambda k: (-(rows.get(k) if rows.get(k) is not None else float("-inf")), k))
    chosen = ranked[0]
    spark = labelled.sparkSession
    return spark.createDataFrame([(k, rows.get(k), k == chosen) for k in ks],
                                 "k int, silhouette double, chosen boolean")


def segment(txns: DataFrame, customers: DataFrame, products: DataFrame, ks=tuple(range(2, 8)),
            restarts: int = 10, seed: int = 42, silhouette_sample: float | None = None) -> Segmentation:
    points = scaled_rfm_points(txns, customers, products)
    labelled = reliable(label_with_models(points, fit_all_k(points, ks, restarts, seed)), "clustered")
    k_scores = score_ks(labelled, list(ks), silhouette_sample, seed)
    chosen = k_scores.where("chosen").first()["k"]
    clustered = labelled.withColumn("raw_cluster", F.col(f"_k{chosen}"))
    return Segmentation(labelled, k_scores, chosen, customer_segments(clustered))


def kmeans_clusters(txns: DataFrame, customers: DataFrame, products: DataFrame, k: int = 3,
                    restarts: int = 10, seed: int = 42) -> DataFrame:
    """(customer_id, cluster) of the best of ``restarts`` K-Means fits for one k."""
    points = scaled_rfm_points(txns, customers, products)
    labelled = label_with_models(points, fit_all_k(points, [k], restarts, seed))
    return labelled.select("customer_id", F.col(f"_k{k}").alias("cluster"))


# ------------------------------------------------------------ dashboard extract

DASHBOARD_COLUMNS = [*TRANSACTIONS.fieldNames(), "segment", "recency", "frequency", "monetary", "is_anomaly",
                     "anomaly_raw_score"]


def dashboard_extract(flagged: DataFrame, segments: DataFrame, products: DataFrame) -> DataFrame:
    """Completed transactions with prepared columns, the customer's segment and RFM figures, and the flag.

    The flagged frame already holds one row per completed transaction, so
    the prepared columns are derived from it directly (no join on
    transaction_id); the customer-grain segments are attached with a salted
    join because one buyer may hold a large share of the rows.
    """
    lookup = bounded_broadcast(clip_prices(products).select("product_id", "unit_price", "category", "merchant"))
    rows = (flagged.select("transaction_id", "customer_id", "product_id", "transaction_date", "quantity",
                           "payment_method", "total_amount", "anomaly_injected", "is_anomaly", "anomaly_raw_score")
            .withColumn("status", F.lit("Completed"))
            .join(lookup, "product_id", "left"))
    rows = add_calendar(rows)
    seg = segments.select("customer_id", "segment", "recency", "frequency", "monetary")
    keys = hot_keys_from_counts(seg, "customer_id", "frequency")
    return salted_join(rows, seg, "customer_id", "left", keys=keys).select(*DASHBOARD_COLUMNS)
