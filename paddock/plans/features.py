"""Feature jobs over a feed folder: ids, encodings, scalings, bins, extractors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import codes
from paddock.functions import columns as C
from paddock.operators import features as FE
from paddock.operators.current import current_table
from paddock.sources.feed import Feed, read_feed
from paddock.sources.schemas import HORSE_ID, RACE_KEY, START_KEY
from paddock.sources.storage import TableStore, digest


def race_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every current race with its text id."""
    return FE.race_id(Feed(spark, feed_dir).races.select(*RACE_KEY))


def horse_race_id(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every current start with its text id."""
    return FE.horse_race_id(Feed(spark, feed_dir).starts.select(*START_KEY))


def encode_categorical(spark: SparkSession, feed_dir: str, column: str = "seibetsu_code") -> DataFrame:
    """Current starts with one indicator column per value of ``column`` (sex by default)."""
    starts = Feed(spark, feed_dir).starts.select(*START_KEY, column)
    return FE.encode_categorical(starts, column)


def normalize_min_max(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Body weight of every current start scaled to 0..1."""
    starts = Feed(spark, feed_dir).starts.select(*START_KEY, C.digits_int("bataiju").alias("bataiju"))
    return FE.normalize_min_max(starts, "bataiju")


def normalize_standard(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Win odds of every current start standardised to mean 0, deviation 1."""
    starts = Feed(spark, feed_dir).starts.select(*START_KEY, C.odds_value().alias("odds"))
    return FE.normalize_standard(starts, "odds")


# Distance bands as right-closed intervals: up to 1400 m, 2000 m, 4000 m.
DISTANCE_EDGES = [0, 1400, 2000, 4000]
DISTANCE_LABELS = [codes.SPRINT, codes.MIDDLE, codes.LONG]


def bin_by_edges(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Every current race's distance labelled by band."""
    races = Feed(spark, feed_dir).races.select(*RACE_KEY, C.digits_int("kyori").alias("kyori_value"))
    return FE.bin_by_edges(races, "kyori_value", DISTANCE_EDGES, DISTANCE_LABELS, out="kyori_bin")


def bin_equal_width(spark: SparkSession, feed_dir: str, bins: int = 10) -> DataFrame:
    """Body weight of every current start in ``bins`` equal-width bins (0-based)."""
    starts = Feed(spark, feed_dir).starts.select(*START_KEY, C.digits_int("bataiju").alias("bataiju"))
    return FE.bin_equal_width(starts, "bataiju", bins, labels=False)


class StartFeatures(FE.FeatureExtractor):
    """Per-start model inputs: ids, race conditions, the runner and its sire.

    ``race_data`` is the wide start table (current races joined to their
    starts); ``horse_data`` the current horse register.
    """

    def extract(self, race_data: DataFrame, horse_data: DataFrame) -> DataFrame:
        h = horse_data.select(HORSE_ID, F.col("ketto_joho_01a").alias("sire_id"), "seinengappi")
        wide = FE.horse_race_id(FE.race_id(race_data)).join(h, HORSE_ID, "left")
        return wide.select(
            "race_id",
            "horse_race_id",
            *START_KEY,
            C.track_type().alias("track_type"),
            C.going().alias("going"),
            C.digits_int("kyori").alias("distance"),
            C.distance_band().alias("distance_category"),
            C.digits_int("barei").alias("age"),
            C.digits_int("bataiju").alias("body_weight"),
            C.digits_int("futan_juryo").alias("carried_weight_tenths"),
            C.odds_value().alias("odds"),
            C.digits_int("tansho_ninkijun").alias("popularity"),
            "sire_id",
            F.when(C.valid_finish(), C.finish_number()).alias("finish"),
        )


def _start_rows(feed: Feed) -> DataFrame:
    races = feed.races.drop("data_kubun", "make_date", "received_at", "shusso_tosu")
    starts = feed.starts.drop("data_kubun", "make_date", "received_at")
    return starts.join(races, RACE_KEY, "inner")


def feature_extractor(spark: SparkSession, feed_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run :class:`StartFeatures`, save the table by name and return it loaded back."""
    feed = Feed(spark, feed_dir)
    ex = StartFeatures(store or TableStore(spark))
    name = f"start_features-{digest(feed_dir)}"
    ex.save(ex.extract(_start_rows(feed), feed.horses), name)
    return ex.load(name)


class FeatureTables(FE.FeatureExtractor):
    """Named save and load of feature tables, without an extraction step."""

    def extract(self, race_data: DataFrame, horse_data: DataFrame) -> DataFrame:
        raise NotImplementedError("this holder only saves and loads")


def current_races_table_name(feed_dir: str) -> str:
    return f"current_races-{digest(feed_dir)}"


def save_feature_table(spark: SparkSession, feed_dir: str, name: str | None = None,
                       store: TableStore | None = None) -> DataFrame:
    """Store the current races under a name, replacing older ones; return them read back."""
    store = store or TableStore(spark)
    races = current_table(read_feed(spark, feed_dir, "jvd_ra"), "jvd_ra")
    return FeatureTables(store).save(races, name or current_races_table_name(feed_dir))


def load_feature_table(spark: SparkSession, feed_dir: str, name: str | None = None,
                       store: TableStore | None = None) -> DataFrame | None:
    """The feature table stored under a name, or None when nothing is stored.

    Without a name, loads the current races stored by :func:`save_feature_table`
    for this feed, storing them first if that was never done.
    """
    store = store or TableStore(spark)
    holder = FeatureTables(store)
    if name is not None:
        return holder.load(name)
    default = current_races_table_name(feed_dir)
    found = holder.load(default)
    if found is None:
        save_feature_table(spark, feed_dir, default, store)
        found = holder.load(default)
    return found
