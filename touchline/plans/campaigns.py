"""Reports for those who buy the ads: what a campaign delivered, and whether its claims hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.channels import AD_SOURCE, WEB_SOURCES
from touchline.functions.time import MS_PER_DAY, utc_month
from touchline.operators import touches
from touchline.operators.nearest import nearest_events
from touchline.operators.quality import quarantine_reasons
from touchline.params import TRANSIT_GOAL, chain_params
from touchline.plans.history import first_deliveries
from touchline.plans.standard import read_current
from touchline.sources import hits as hit_io

# The months that the current export covers.
SEASON = dict(start="2025-01-01", finish="2025-05-01")

CLAIM_COLUMNS = ["ProjectID", "ClientID", "src", "adr_profile", "adr_typenum", "goal", "HitTimeStamp"]


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions that the ad platforms claim, each once as first delivered."""
    return first_deliveries(spark.read.parquet(hit_io.table_path(data_dir, "ad_conversions")), CLAIM_COLUMNS)


def _count_if_view(view: bool) -> Column:
    shown = F.coalesce(F.col("adr_typenum") == "0", F.lit(False))
    return F.count_if(shown if view else ~shown)


def campaign_report(ad_hits: DataFrame, claims: DataFrame) -> DataFrame:
    """Views, clicks, reach and claimed conversions per project, ad profile and UTC month.

    Hits are first summed up per visitor, so the distinct visitors of a profile,
    and those that no other profile reached, are plain counts afterwards.
    """
    by = ["ProjectID", "adr_profile", "month"]
    month = utc_month(F.col("HitTimeStamp"))
    visitors = ad_hits.groupBy("ProjectID", month.alias("month"), "ClientID", "adr_profile").agg(
        _count_if_view(True).alias("views"), _count_if_view(False).alias("clicks")
    )
    met = Window.partitionBy("ProjectID", "month", "ClientID")
    visitors = visitors.withColumn("only", F.count(F.lit(1)).over(met) == 1)
    delivered = visitors.groupBy(*by).agg(
        F.sum("views").alias("views"), F.sum("clicks").alias("clicks"), F.count(F.lit(1)).alias("reach"), F.count_if("only").alias("own_reach")
    )
    claimed = claims.groupBy("ProjectID", "adr_profile", month.alias("month")).agg(
        _count_if_view(True).alias("view_claims"), _count_if_view(False).alias("click_claims")
    )
    counts = ["views", "clicks", "reach", "own_reach", "view_claims", "click_claims"]
    return delivered.join(claimed, by, "full_outer").select(*by, *[F.coalesce(c, F.lit(0)).alias(c) for c in counts])


def ad_campaign_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign report of the season's months over clean ad hits and claims."""
    season = chain_params(**SEASON)
    hits = spark.read.parquet(hit_io.table_path(data_dir, "hits")).where(F.size(quarantine_reasons()) == 0)
    hits = first_deliveries(hits, ["ProjectID", "ClientID", "src", "adr_profile", "adr_typenum", "HitTimeStamp"])
    claims = read_claims(spark, data_dir).where("ProjectID IS NOT NULL AND adr_profile IS NOT NULL")
    ads = [touches.filter_report_window(t, season).where(F.col("src") == AD_SOURCE) for t in (hits, claims)]
    return campaign_report(*ads)


def audit_claims(claims: DataFrame, hits: DataFrame) -> DataFrame:
    """Each claim with the visitor's last ad contact before it and the site's closest record of the same goal."""
    claims = claims.withColumn("at", F.col("HitTimeStamp"))
    hits = hits.withColumn("at", F.col("HitTimeStamp"))
    contacts = hits.where(F.col("goal").isNull() | (F.col("goal") == TRANSIT_GOAL))
    visitor = ["ProjectID", "ClientID"]
    closer_before = F.col("before").isNotNull() & (F.col("after").isNull() | (F.col("at") - F.col("before") <= F.col("after") - F.col("at")))
    searches = {
        "contact_ms": ([*visitor, "src"], contacts, F.col("before")),
        "profile_contact_ms": ([*visitor, "src", "adr_profile"], contacts, F.col("before")),
        "site_goal_ms": ([*visitor, "goal"], hits.where(F.col("src").isin(*WEB_SOURCES)), F.when(closer_before, F.col("before")).otherwise(F.col("after"))),
    }
    found = claims
    for name, (keys, events, chosen) in searches.items():
        nearest = nearest_events(claims, events, keys).select(*keys, "at", chosen.alias(name))
        found = found.join(nearest, [*keys, "at"], "left")
    return found.select("hit_id", *visitor, "src", "adr_profile", "goal", F.col("at").alias("claim_ms"), *searches)


def ad_claim_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every claimed conversion against the hits of its visitor."""
    return audit_claims(read_claims(spark, data_dir), read_current(spark, data_dir))


def survival_curve(hits: DataFrame, goals: tuple[int, ...], until_ms: int) -> DataFrame:
    """Kaplan-Meier estimate of staying unconverted, per project, platform of the first contact and day since.

    Visitors without a conversion are observed until ``until_ms``. Only counts
    per day reach the windows.
    """
    at = F.col("HitTimeStamp")
    clients = hits.groupBy("ProjectID", "ClientID").agg(
        F.min(F.struct("HitTimeStamp", "src")).alias("entry"), F.min(F.when(F.col("goal").isin(*goals), at)).alias("converted_at")
    )
    waited = F.coalesce("converted_at", F.lit(until_ms)) - F.col("entry.HitTimeStamp")
    days = clients.groupBy("ProjectID", F.col("entry.src").alias("entry_src"), F.floor(waited / F.lit(MS_PER_DAY)).alias("day")).agg(
        F.count(F.lit(1)).alias("_left"), F.count("converted_at").alias("converted")
    )
    curve = Window.partitionBy("ProjectID", "entry_src").orderBy("day")
    days = days.withColumn("at_risk", F.sum("_left").over(curve.rowsBetween(0, Window.unboundedFollowing)))
    stay = (F.col("at_risk") - F.col("converted")) / F.col("at_risk")
    survival = F.product(stay).over(curve.rowsBetween(Window.unboundedPreceding, 0))
    return days.select("ProjectID", "entry_src", "day", "at_risk", "converted", survival.alias("survival"))


def conversion_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long the season's visitors of each project take to reach the target goal."""
    p = chain_params(**SEASON)
    hits = touches.filter_goals(touches.filter_sources(read_current(spark, data_dir), p.sources), p.goals)
    hits = touches.filter_report_window(hits, p).where("ProjectID IS NOT NULL AND ClientID IS NOT NULL")
    return survival_curve(hits, p.goals, p.finish_ms)
