"""Models over bookings and driver engagement, trained with Spark ML.

Training is distributed (Spark ML's tree-aggregated gradient steps and
k-means), features are built with DataFrame expressions, and only model
parameters (a few coefficients or five cluster centres) ever reach the
driver.  Held-out rows are scored in the same distributed way.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.functions.clock import minutes_between
from farelens.functions.metadata import key_number, parse_meta
from farelens.plans.drivers import driver_engagement_profile
from farelens.plans.event_audit import documents
from farelens.plans.fares import fare_bookings
from farelens.session import cut_lineage, written
from farelens.sources.tables import Tables

_BOOKING_FEATURES = ("max_fare", "has_fare", "is_picknow", "lead_minutes", "log_lead_minutes", "pickup_hour")


def booking_features(tables: Tables) -> DataFrame:
    """Features known when a booking is made: its largest added fare (0 if
    none), whether it has one, ride-now flag, lead time, city and pickup hour."""
    fares = fare_bookings(tables)
    bookings = tables.app_booking.where(F.col("pickup_datetime").isNotNull())
    out = bookings.join(fares, "id", "left")
    return out.select(
        "id", "booking_id", "status", "driver_id", "city_id",
        F.coalesce(F.col("max_fare"), F.lit(0)).cast("double").alias("max_fare"),
        F.col("max_fare").isNotNull().cast("double").alias("has_fare"),
        F.col("is_picknow").cast("double").alias("is_picknow"),
        minutes_between(F.col("created_at"), F.col("pickup_datetime")).alias("lead_minutes"),
        F.hour("pickup_datetime").cast("double").alias("pickup_hour"),
    ).withColumn("log_lead_minutes", F.log1p(F.greatest(F.col("lead_minutes"), F.lit(0.0))))


def _holdout(id_col: str = "id") -> F.Column:
    """Every fifth booking by id is held out for scoring."""
    return F.col(id_col) % 5 == 0


def _fit_and_score(rows: DataFrame, label: F.Column, numeric: tuple[str, ...], categorical: tuple[str, ...],
                   held_out: F.Column, keep: tuple[str, ...]) -> DataFrame:
    data = rows.withColumn("label", label.cast("double"))
    stages = []
    encoded = []
    for c in categorical:
        data = data.withColumn(f"{c}__idx", F.col(c).cast("double"))
        stages.append(OneHotEncoder(inputCol=f"{c}__idx", outputCol=f"{c}__vec", handleInvalid="keep"))
        encoded.append(f"{c}__vec")
    stages += [
        VectorAssembler(inputCols=[*numeric, *encoded], outputCol="raw", handleInvalid="keep"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
    ]
    train = data.where(~held_out)
    features = Pipeline(stages=stages).fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1).fit(features.transform(train))
    # The fitted classifier holds the session through its training summary and
    # so cannot be sent to tasks; its coefficients can.
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients])
    terms = F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w)
    margin = F.aggregate(terms, F.lit(float(model.intercept)), lambda total, term: total + term)
    return features.transform(data.where(held_out)).select(
        *keep, F.col("label").cast("int").alias("label"), (1 / (1 + F.exp(-margin))).alias("score"))


def assignment_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that a booking gets a driver, from its fare, timing and city;
    trained on four fifths of bookings, scored on the held-out fifth."""
    rows = booking_features(Tables(spark, base_dir))
    return _fit_and_score(rows, F.col("driver_id").isNotNull(), _BOOKING_FEATURES, ("city_id",), _holdout(),
                          ("booking_id",))


def cancellation_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chance that a booking is cancelled, from what is known at booking time;
    only bookings that reached an end state (completed, cancelled, no driver)."""
    rows = booking_features(Tables(spark, base_dir)).where(F.col("status").isin(5, 6, 7))
    return _fit_and_score(rows, F.col("status") == 6, _BOOKING_FEATURES, ("city_id",), _holdout(),
                          ("booking_id",))


def driver_open_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the fare shown, fare eligibility and distance change a driver's
    chance of opening a booking after first seeing it.

    One row per (booking, driver) with an impression: the shown fare,
    eligibility and distance of the first impression, and whether the driver
    opened the booking at or after it.  Pairs of every fifth booking (by a
    hash of its code) are held out and scored.
    """
    ev = documents(spark, base_dir).where(F.col("driver_id").isNotNull() & F.col("event_time").isNotNull())
    meta = parse_meta(F.col("meta_data"))
    seen = ev.where(F.col("event_name") == "booking_impression").select(
        "booking_id", "driver_id", "event_time", "_id",
        key_number(meta, "pf", None).alias("pf"), key_number(meta, "pf_elg", None).alias("pf_elg"),
        key_number(meta, "dist_km", None).alias("dist_km"))
    first = seen.groupBy("booking_id", "driver_id").agg(
        F.min(F.struct("event_time", "_id", "pf", "pf_elg", "dist_km")).alias("f"))
    opens = ev.where(F.col("event_name") == "booking_details_open").groupBy("booking_id", "driver_id").agg(
        F.max("event_time").alias("last_open"))
    pairs = first.join(opens, ["booking_id", "driver_id"], "left").select(
        "booking_id", "driver_id",
        F.coalesce(F.col("f.pf"), F.lit(0.0)).alias("pf"),
        F.coalesce(F.col("f.pf_elg") == 1, F.lit(False)).cast("double").alias("eligible"),
        F.col("f.dist_km").alias("dist_km"),
        F.col("f.dist_km").isNull().cast("double").alias("no_distance"),
        F.coalesce(F.col("last_open") >= F.col("f.event_time"), F.lit(False)).alias("opened"),
    ).withColumn("dist_km", F.coalesce(F.col("dist_km"), F.lit(0.0)))
    # Fitting and scoring pass over the pairs several times.
    pairs = written(pairs, "booking-drivers")
    held_out = F.pmod(F.xxhash64("booking_id"), F.lit(5)) == 0
    scored = _fit_and_score(pairs, F.col("opened"), ("pf", "eligible", "dist_km", "no_distance"), (),
                            held_out, ("booking_id", "driver_id", "pf", "eligible", "dist_km"))
    return scored.withColumn("eligible", F.col("eligible") == 1.0)


def fare_uplift_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, how much adding a pickup fare raises the chance of
    assignment, adjusted for booking timing.

    Bookings are stratified by ride-now flag, lead-time band and pickup-hour
    band.  Within each stratum holding both kinds of booking the assignment
    rates of fare and no-fare bookings are compared; the adjusted uplift
    averages these differences weighted by the stratum's fare bookings (the
    effect on bookings that got a fare).
    """
    rows = booking_features(Tables(spark, base_dir)).withColumns({
        "assigned": F.col("driver_id").isNotNull().cast("double"),
        "lead_band": F.when(F.col("lead_minutes") < 15, 0).when(F.col("lead_minutes") < 60, 1)
        .when(F.col("lead_minutes") < 360, 2).otherwise(3),
        "hour_band": (F.col("pickup_hour") / 4).cast("int"),
    })
    fare = F.col("has_fare") == 1.0
    strata = rows.groupBy("city_id", "is_picknow", "lead_band", "hour_band").agg(
        F.count_if(fare).alias("n_fare"), F.count_if(~fare).alias("n_other"),
        F.avg(F.when(fare, F.col("assigned"))).alias("rate_fare"),
        F.avg(F.when(~fare, F.col("assigned"))).alias("rate_other"),
    )
    both = (F.col("n_fare") > 0) & (F.col("n_other") > 0)
    diff = F.col("rate_fare") - F.col("rate_other")
    out = strata.groupBy("city_id").agg(
        F.sum("n_fare").alias("fare_bookings"), F.sum("n_other").alias("other_bookings"),
        (F.sum(F.col("rate_fare") * F.col("n_fare")) / F.sum("n_fare")).alias("fare_assign_rate"),
        (F.sum(F.col("rate_other") * F.col("n_other")) / F.sum("n_other")).alias("other_assign_rate"),
        (F.sum(F.when(both, diff * F.col("n_fare"))) / F.sum(F.when(both, F.col("n_fare")))).alias(
            "adjusted_uplift"),
        F.count_if(both).alias("strata_compared"),
    )
    return out.withColumn("raw_uplift", F.col("fare_assign_rate") - F.col("other_assign_rate"))


def _standardised_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    prof = driver_engagement_profile(spark, base_dir).select(
        "driver_id", F.log1p("events").alias("x0"), F.log1p("bookings_seen").alias("x1"),
        F.coalesce(F.col("open_rate"), F.lit(0.0)).alias("x2"))
    stats = prof.agg(*[F.avg(c).alias(f"m{c}") for c in ("x0", "x1", "x2")],
                     *[F.stddev_pop(c).alias(f"s{c}") for c in ("x0", "x1", "x2")]).first()
    cols = []
    for c in ("x0", "x1", "x2"):
        sd = stats[f"s{c}"] or 1.0
        cols.append(((F.col(c) - F.lit(stats[f"m{c}"])) / F.lit(sd)).alias(c))
    return prof.select("driver_id", *cols)


def _assign(features: DataFrame, centres: list[tuple[float, float, float]]) -> DataFrame:
    """Nearest centre per driver, ties to the lower cluster number."""
    options = []
    for i, c in enumerate(centres):
        d2 = sum((F.col(f"x{j}") - F.lit(c[j])) ** 2 for j in range(3))
        options.append(F.struct(d2.alias("d2"), F.lit(i).alias("cluster")))
    best = F.array_min(F.array(*options))
    return features.withColumn("best", best).select(
        "driver_id", "x0", "x1", "x2", F.col("best.cluster").alias("cluster"),
        F.sqrt(F.col("best.d2")).alias("distance"))


def driver_engagement_clusters(spark: SparkSession, base_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """Five behaviour groups of drivers from standardised log events, log
    bookings seen and open rate.

    Spark ML's k-means (k-means|| start) gives the initial centres; exact
    Lloyd rounds then run until no driver changes cluster, so every driver
    sits in the cluster whose centre (its members' mean) is nearest.
    Clusters are numbered by their centre's first feature, ascending.
    """
    features = cut_lineage(_standardised_profile(spark, base_dir))
    vec = VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="v").transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="v", maxIter=50).fit(vec)
    centres = sorted(tuple(float(x) for x in c) for c in model.clusterCenters())
    assigned = cut_lineage(_assign(features, centres))
    while True:
        means = {r.cluster: (r.m0, r.m1, r.m2) for r in assigned.groupBy("cluster").agg(
            F.avg("x0").alias("m0"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2")).collect()}
        centres = sorted(means.get(i, centres[i]) for i in range(len(centres)))
        nxt = cut_lineage(_assign(features, centres))
        moved = nxt.join(assigned.select("driver_id", F.col("cluster").alias("was")), "driver_id").where(
            F.col("cluster") != F.col("was")).limit(1).count()
        assigned = nxt
        if not moved:
            break
    return assigned.select("driver_id", F.col("cluster").cast("int").alias("cluster"), "distance")


