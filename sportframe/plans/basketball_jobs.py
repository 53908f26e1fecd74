"""Basketball jobs: play merge, labels, scores, tracking parse and possessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportframe.operators import basketball as bb, players
from sportframe.operators import tracking as tr
from sportframe.session import cut_lineage, new_folder
from sportframe.sources import stage
from sportframe.sources import tracking as trk
from sportframe.sources.tables import read_table

MERGE_COLUMNS = ["game_id", "game_id_int", "EVENTNUM", "PERIOD", "EVENTMSGTYPE", "HOMEDESCRIPTION",
                 "VISITORDESCRIPTION", "SCORE", "PERIOD_shot", "SHOT_TYPE", "SHOT_MADE_FLAG", "SHOT_DISTANCE"]
DEFAULT_STRIDE = 50


def _plays(spark, base_dir):
    return read_table(spark, base_dir, "plays")


def _shots(spark, base_dir):
    return read_table(spark, base_dir, "shots")


def merged_plays(spark: SparkSession, base_dir: str) -> DataFrame:
    merged, _ = bb.merge_plays_shots(_plays(spark, base_dir), _shots(spark, base_dir))
    return merged


def run_basketball_merge(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge plays and shots, write the table and its join report to a new folder.

    Returns the merged table as read back from storage, so later steps start from the
    written files rather than recomputing the join.
    """
    plays, shots = _plays(spark, base_dir), _shots(spark, base_dir)
    merged, keys = bb.merge_plays_shots(plays, shots)
    out_dir = out_dir or new_folder(spark, "basketball_merge")
    merged.write.mode("errorifexists").parquet(f"{out_dir}/plays")
    written = spark.read.parquet(f"{out_dir}/plays")
    bb.merge_report(plays, shots, written, keys).write.mode("errorifexists").parquet(f"{out_dir}/report")
    return written.select(*MERGE_COLUMNS)


def run_play_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return bb.play_labels(merged_plays(spark, base_dir))


def run_play_side_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return bb.play_side_labels(_plays(spark, base_dir))


def run_forward_fill_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return bb.forward_fill_score(_plays(spark, base_dir))


def run_join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return bb.join_coverage(merged_plays(spark, base_dir))


def tracked_game_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game ids named by the tracking files (the games with movement data)."""
    docs = read_table(spark, base_dir, "tracking_docs", columns=["file_name"])
    digits = F.regexp_extract("file_name", r"^(\d+)\.json$", 1)
    return docs.select(digits.try_cast("bigint").alias("GAME_ID")).where(F.col("GAME_ID").isNotNull())


def run_plays_for_games(spark: SparkSession, base_dir: str, game_ids=None) -> DataFrame:
    plays, shots = _plays(spark, base_dir), _shots(spark, base_dir)
    if game_ids is None:
        requested = tracked_game_ids(spark, base_dir)
    else:
        ids = [int(str(g)) for g in game_ids]
        plays, shots = plays.where(F.col("GAME_ID").isin(ids)), shots.where(F.col("GAME_ID").isin(ids))
        requested = bb.game_id_frame(spark, ids)
    return bb.plays_for_games(plays, shots, requested)


def parsed_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return trk.parse_documents(read_table(spark, base_dir, "tracking_docs"))


def run_tracking_file_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return trk.file_report(parsed_docs(spark, base_dir))


def run_tracking_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    return trk.inventory(parsed_docs(spark, base_dir))


def run_tracking_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return trk.frames(trk.valid_moments(trk.raw_moments(parsed_docs(spark, base_dir))))


def run_stride_sample(spark: SparkSession, base_dir: str, stride: int = DEFAULT_STRIDE) -> DataFrame:
    f = trk.frames(trk.valid_moments(trk.raw_moments(parsed_docs(spark, base_dir), stride)))
    return f.select("game_id", "event_pos", "moment_index", "period", "game_clock", "shot_clock")


def run_frame_geometry(spark: SparkSession, base_dir: str) -> DataFrame:
    g = trk.geometry(trk.valid_moments(trk.raw_moments(parsed_docs(spark, base_dir))))
    return g.select("game_id", "event_pos", "moment_index", "players", "mean_dist", "std_dist", "x_range",
                    "y_range", "min_hoop_dist", "near_hoop", "ball_hoop_dist", "low_clock")


def sampled_geometry(spark: SparkSession, base_dir: str, stride: int = DEFAULT_STRIDE) -> DataFrame:
    return trk.geometry(trk.valid_moments(trk.raw_moments(parsed_docs(spark, base_dir), stride)))


def event_table(spark: SparkSession, base_dir: str, stride: int = DEFAULT_STRIDE) -> DataFrame:
    """Per-event movement, materialised once on shared storage.

    Global ranks and quantile cut-offs read this table several times; cutting the lineage
    here parses the tracking documents once instead of once per pass. The table has one
    row per tracked event, a small fraction of the raw moments.
    """
    return cut_lineage(tr.event_movement(sampled_geometry(spark, base_dir, stride)))


def possession_table(spark: SparkSession, base_dir: str, stride: int = DEFAULT_STRIDE) -> DataFrame:
    """Per-possession summary, materialised once for the same reason as ``event_table``."""
    return cut_lineage(tr.possession_summary(sampled_geometry(spark, base_dir, stride)))


TRACKED_COLUMNS = ["file_name", "game_id", "event_pos", "event_id", "moments", "clock_start", "clock_end", *tr.RANKED, "ball_hoop_dist", "intensity",
                   "has_play", *tr.PLAY_FLAGS, "has_shot_chart", "points"]


def run_matched_tracking_dataset(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One training row for each tracked event: its movement and what really happened.

    The rows and a report of all tracking files, unreadable ones included, are written as new
    versions below ``out_dir``.
    """
    parsed = parsed_docs(spark, base_dir)
    out_dir = out_dir or new_folder(spark, "matched_tracking")
    stage.write_version(trk.file_report(parsed), f"{out_dir}/report")
    keys = ("file_name", "game_id")
    events = tr.tracked_events(trk.geometry(trk.valid_moments(trk.raw_moments(parsed, keys=keys), keys), keys))
    rows = tr.label_tracked_events(events, _plays(spark, base_dir), _shots(spark, base_dir)).select(*TRACKED_COLUMNS)
    return spark.read.parquet(stage.write_version(rows, f"{out_dir}/events"))


def _reported_moments(spark: SparkSession, base_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """All documents and their valid moments; the report of the files is written below ``out_dir``."""
    parsed, keys = parsed_docs(spark, base_dir), ("file_name", "game_id")
    stage.write_version(trk.file_report(parsed), f"{out_dir}/files")
    return parsed, trk.valid_moments(trk.raw_moments(parsed, keys=keys), keys)


def run_player_workload(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distance, time and speed of each player by document; unreadable documents are reported below ``out_dir``."""
    _, moments = _reported_moments(spark, base_dir, out_dir or new_folder(spark, "player_workload"))
    return players.player_workload(moments)


def run_shot_defence(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """How closely each charted shot was guarded.

    Below ``out_dir`` lie the shots, a report of the tracking files and one of the shots by game:
    how many there are and how many were found in the tracking data.
    """
    out_dir = out_dir or new_folder(spark, "shot_defence")
    parsed, moments = _reported_moments(spark, base_dir, out_dir)
    guarded = players.shot_defence(_shots(spark, base_dir), moments, parsed.where("readable").select("game_id"))
    written = spark.read.parquet(stage.write_version(guarded, f"{out_dir}/shots"))
    found = written.groupBy("game_id").agg(F.count("*").alias("shots"), F.count("moment_clock").alias("found"))
    stage.write_version(found, f"{out_dir}/games")
    return written


def run_game_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    return bb.game_flow(_plays(spark, base_dir))


def run_event_movement(spark: SparkSession, base_dir: str, stride: int = DEFAULT_STRIDE) -> DataFrame:
    return tr.rank_intensity(event_table(spark, base_dir, stride), tr.EVENT_KEY)


def run_possession_summary(spark: SparkSession, base_dir: str, stride: int = 1) -> DataFrame:
    return tr.possession_summary(sampled_geometry(spark, base_dir, stride))


def run_rank_intensity(spark: SparkSession, base_dir: str, stride: int = 1) -> DataFrame:
    pos = possession_table(spark, base_dir, stride)
    return tr.rank_intensity(pos, tr.EVENT_KEY).select("game_id", "event_pos", "possession_id", "intensity")


POSSESSION_NUMERIC = ["period", "possession_duration", "avg_distance", "std_distance", "spread_x", "spread_y",
                      "ball_x", "ball_y", "shot_clock_start", "shot_clock_end", "players_count", "ball_hoop_dist",
                      "min_player_hoop_dist", "players_near_hoop", "low_shot_clock"]


def run_tracking_possessions(spark: SparkSession, base_dir: str, stride: int = DEFAULT_STRIDE) -> DataFrame:
    """Documents -> sampled frames -> possessions, medians filled, ranked and labelled."""
    pos = possession_table(spark, base_dir, stride)
    pos = tr.median_impute(pos, POSSESSION_NUMERIC)
    # The ranked table is read twice (cut-off, then labels); read it from storage.
    pos = cut_lineage(tr.rank_intensity(pos, tr.EVENT_KEY))
    return tr.dangerous_possession(pos)


def run_dangerous_possession(spark: SparkSession, base_dir: str, stride: int = 1) -> DataFrame:
    return run_tracking_possessions(spark, base_dir, stride).select(
        "game_id", "event_pos", "possession_id", "ball_hoop_dist", "min_player_hoop_dist", "low_shot_clock",
        "players_near_hoop", "intensity", "possession_is_dangerous")


def late_game_plays(spark: SparkSession, base_dir: str, tracked: bool = True) -> DataFrame:
    """Labelled plays with scores, and with their movement over every moment if ``tracked``."""
    from sportframe.operators import late_game as lg

    return lg.play_table(merged_plays(spark, base_dir), run_event_movement(spark, base_dir, stride=1) if tracked else None)


def run_checkpoint_snapshot(spark: SparkSession, base_dir: str, tracked: bool = True) -> DataFrame:
    from sportframe.operators import late_game as lg

    return lg.checkpoint_snapshot(late_game_plays(spark, base_dir, tracked))


def run_play_sequences(spark: SparkSession, base_dir: str, steps: int = 40) -> DataFrame:
    from sportframe.operators import late_game as lg

    plays = late_game_plays(spark, base_dir)
    return lg.padded_sequences(plays, lg.checkpoint_snapshot(plays), steps)


def game_split(snapshot: DataFrame, seed: int = 42) -> DataFrame:
    from sportframe.operators import splits

    return splits.grouped_split(snapshot, seed=seed, key="game_id")


def run_margin_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the training-mean margin change for every test game."""
    from sportframe.operators import late_game as lg

    # One row per game, read by the split, the training mean and the test metrics.
    snap = cut_lineage(run_checkpoint_snapshot(spark, base_dir, tracked=False), "checkpoint_snapshot")
    j = snap.join(game_split(snap), "game_id").select(
        "game_id", "split", F.col("score_diff_change_after_checkpoint").alias("target"))
    mean = j.where(F.col("split") == "train").agg(F.avg("target")).first()[0]
    test = j.where(F.col("split") == "test").withColumn("prediction", F.lit(mean).cast("double"))
    return lg.regression_metrics(test.withColumn("model", F.lit("train_mean")))


def run_late_game_forecast(spark: SparkSession, base_dir: str, steps: int = 40) -> DataFrame:
    """Linear regression on padded, train-scaled sequences against the mean baseline."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    from sportframe.operators import late_game as lg

    # The play table feeds the snapshot and the sequences, and the sequences feed the
    # scaling statistics, the fit and both scorings: write each once.
    plays = cut_lineage(late_game_plays(spark, base_dir), "late_game_plays")
    snap = cut_lineage(lg.checkpoint_snapshot(plays), "checkpoint_snapshot")
    seqs = cut_lineage(lg.padded_sequences(plays, snap, steps).join(game_split(snap), "game_id"), "play_sequences")
    flat = seqs.select("game_id", "split", "target", F.flatten("sequence").alias("x"))
    nf = len(lg.SEQUENCE_FEATURES)
    # Scaling is fitted after padding (the padded zeros enter the statistics), per feature.
    long = flat.where(F.col("split") == "train").select(F.posexplode("x").alias("i", "v"))
    stats = long.groupBy((F.col("i") % nf).alias("f")).agg(F.avg("v").alias("m"), F.stddev_pop("v").alias("s")).collect()
    mean = [0.0] * nf
    scale = [1.0] * nf
    for r in stats:
        mean[r["f"]] = r["m"] or 0.0
        scale[r["f"]] = r["s"] if r["s"] else 1.0
    m_arr = F.array(*[F.lit(float(v)) for v in mean])
    s_arr = F.array(*[F.lit(float(v)) for v in scale])
    scaled = flat.select("game_id", "split", "target", array_to_vector(F.transform(
        "x", lambda v, i: (v - F.get(m_arr, i % nf)) / F.get(s_arr, i % nf))).alias("features"))
    train = scaled.where(F.col("split") == "train")
    test = scaled.where(F.col("split") == "test")
    model = LinearRegression(featuresCol="features", labelCol="target", regParam=1.0, elasticNetParam=0.0,
                             maxIter=50).fit(train)
    pred = model.transform(test).select("target", "prediction", F.lit("linear_sequence").alias("model"))
    base_mean = train.agg(F.avg("target")).first()[0]
    base = test.select("target", F.lit(base_mean).cast("double").alias("prediction"), F.lit("train_mean").alias("model"))
    return lg.regression_metrics(pred.unionByName(base))


def run_regression_feature_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which play features move with the late-game margin change: forest importance and r.

    Rows are the plays up to and including each game's checkpoint (no play after it), each
    labelled with its game's margin change after the checkpoint.
    """
    from sportframe.operators import late_game as lg
    from sportframe.operators import models

    plays = cut_lineage(late_game_plays(spark, base_dir), "late_game_plays")
    snap = lg.checkpoint_snapshot(plays).select(
        "game_id", F.col("checkpoint_event_id").alias("_cp"), F.col("score_diff_change_after_checkpoint").alias("target"))
    hist = (F.col("PERIOD") < 4) | ((F.col("PERIOD") == 4) & (F.col("EVENTNUM") <= F.col("_cp")))
    rows = plays.join(snap, "game_id").where(hist)
    return models.regression_feature_report(rows, lg.SEQUENCE_FEATURES, "target")
