"""Command-line entry point: run one workflow on an input and write its outputs.

    python -m fitspark <workflow> --input PATH [--format parquet|csv] --output FOLDER [options]

Inputs are a Parquet path, or a CSV file, glob or folder whose files each start
with a header line. Every output table is written as Parquet to
``<output>/<name>``, which must not exist yet. ``ingest-csv`` instead appends
the not yet seen CSV files of ``--input`` to the Parquet table at ``--output``,
keeping its progress in ``--checkpoint`` so reruns add each file exactly once.
``inactivity-train`` saves a model in the new folder ``--output``, and ``inactivity-score``
ranks the newest month's subscribers with that ``--model``.
An existing session (for example from ``spark-submit``) is used as it is; a new
one is created without the web UI unless ``--spark-ui`` is given.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession


def _floats(text: str) -> list[float]:
    return [float(x) for x in text.split(",") if x.strip()]


def _ints(text: str) -> list[int]:
    return [int(x) for x in text.split(",") if x.strip()]


def _names(text: str | None, default) -> list[str]:
    return [x.strip() for x in text.split(",") if x.strip()] if text else list(default)


def _read(spark: SparkSession, args, table: str) -> DataFrame:
    from fitspark.sources.tables import SCHEMAS, read_input

    return read_input(spark, args.input, args.format, None if args.infer else SCHEMAS[table])


def _write(outputs: dict[str, DataFrame], folder: str) -> None:
    for name, df in outputs.items():
        df.write.mode("errorifexists").parquet(os.path.join(folder, name))
        print(f"wrote {name}")


def run(spark: SparkSession, args) -> dict[str, DataFrame]:
    """Run the chosen workflow and return its output tables by name."""
    from fitspark.operators import metrics, models, tuning
    from fitspark.plans import courses, gym, houses, subscribers, trials, tuned

    w = args.workflow
    share = 0.1 if w in ("engagement", "inactivity", "inactivity-train") else 0.2
    args.holdout = share if args.holdout is None else args.holdout
    args.validation = share if args.validation is None else args.validation
    if w == "gym-reps":
        measures = args.measures.split(",") if args.measures else list(gym.MEASURES)
        fitted = gym.fit_reps_model(_read(spark, args, "gym_competitors"), args.label or "NoOfReps", measures)
        predictions = gym.reps_predictions(fitted)
        return {
            "predictions": predictions,
            "terms": models.terms(spark, fitted.model, fitted.names),
            "fit": metrics.regression_metrics(predictions),
        }
    if w == "gym-segments":
        measures = args.measures.split(",") if args.measures else list(gym.CLUSTER_MEASURES)
        inp = gym.cluster_input(_read(spark, args, "gym_competitors"), measures)
        return {"sweep": gym.segment_sweep(spark, inp, _ints(args.ks), args.seed)}
    if w == "house-screening":
        screening = houses.feature_screening(
            _read(spark, args, "house_sales"), args.target,
            _names(args.numeric, houses.SCREEN_TARGET_COLUMNS), _names(args.kept, houses.SCREEN_KEPT_COLUMNS),
        )
        return {"screening": screening}
    if w == "house-price":
        run_ = houses.price_model(
            _read(spark, args, "house_sales"), args.seed, args.holdout, args.validation,
            _floats(args.reg_params or "0.01,0.1,0.5"), _floats(args.elastic_nets),
            label=args.label or "price",
            numeric=_names(args.numeric, houses.PRICE_FEATURES),
            categorical=_names(args.categorical, houses.CATEGORY_COLUMNS),
        )
        return _tuned_outputs(spark, run_, "validation_r2", tuned, tuning, linear=True)
    if w == "inactivity-score":
        if not args.model:
            raise SystemExit("inactivity-score needs --model")
        return {"watchlist": subscribers.watchlist(_read(spark, args, "subscriber_views"), args.model)}
    if w in ("engagement", "inactivity", "inactivity-train"):
        views = _read(spark, args, "subscriber_views")
        grid = _floats(args.reg_params or "0.01,0.1,0.3,0.5,0.7,1")
        columns = dict(
            numeric=_names(args.numeric, subscribers.NUMERIC_FEATURES),
            categorical=_names(args.categorical, subscribers.CATEGORIES),
        )
        if w == "inactivity-train":
            subscribers.train_inactivity(
                views, args.output, args.seed, validation=args.validation, reg_params=grid,
                elastic_nets=_floats(args.elastic_nets), exclude_cancelled=not args.keep_cancelled,
                selection=args.selection, **columns
            )
            return {}
        if w == "engagement":
            run_ = subscribers.engagement_model(
                views, args.seed, args.holdout, args.validation, grid, _floats(args.elastic_nets),
                exclude_cancelled=not args.keep_cancelled, **columns
            )
            return _tuned_outputs(spark, run_, "validation_r2", tuned, tuning, linear=True)
        run_ = subscribers.inactivity_model(
            views, args.seed, args.holdout, args.validation, grid, _floats(args.elastic_nets),
            exclude_cancelled=not args.keep_cancelled, selection=args.selection, **columns
        )
        out = _tuned_outputs(spark, run_, "validation_accuracy", tuned, tuning, linear=False)
        out["report"] = subscribers.classifier_report(run_)
        return out
    if w == "trial-trees":
        run_ = trials.conversion_holdout(
            _read(spark, args, "free_trials"), args.seed, args.holdout,
            _names(args.numeric, trials.NUMERIC), args.max_depth, args.trees,
        )
        return {
            "accuracy": trials.holdout_accuracy(run_),
            "predictions": trials.holdout_predictions(run_),
            "rules": trials.tree_rule_table(spark, run_.fits),
            "country_groups": trials.fitted_dictionary(spark, run_.fits),
        }
    if w == "ingest-csv":
        from fitspark.sources.tables import SCHEMAS
        from fitspark.streaming import ingest_available

        if not args.checkpoint:
            raise SystemExit("ingest-csv needs --checkpoint")
        ingest_available(spark, args.input, SCHEMAS[args.table], args.output, args.checkpoint)
        return {}
    if w == "course-recs":
        recs = courses.recommendations(
            _read(spark, args, "course_views"), args.seed, args.k,
            user=args.user_col, item=args.item_col, share=args.share_col, factor=args.factor,
            rank=args.rank, max_iter=args.iterations, reg_param=args.als_reg, user_blocks=args.user_blocks,
        )
        return {"recommendations": recs}
    raise SystemExit(f"unknown workflow {w}")


def _tuned_outputs(spark, run_, score_name, tuned, tuning, linear: bool) -> dict[str, DataFrame]:
    out = {
        "grid": tuning.grid_table(spark, run_.search, score_name),
        "terms": tuned.terms_report(spark, run_),
    }
    if linear:
        out["fit"] = tuned.fit_report(run_)
    return out


def parser() -> argparse.ArgumentParser:
    """The command-line options."""
    p = argparse.ArgumentParser(prog="fitspark", description=__doc__.splitlines()[0])
    p.add_argument(
        "workflow",
        choices=[
            "gym-reps", "gym-segments", "house-screening", "house-price", "engagement",
            "inactivity", "inactivity-train", "inactivity-score", "trial-trees", "course-recs", "ingest-csv",
        ],
    )
    p.add_argument("--input", required=True, help="Parquet path, or CSV file, glob or folder")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--infer", action="store_true", help="infer CSV column types instead of the declared schema")
    p.add_argument("--output", required=True, help="folder for the output tables")
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--holdout", type=float, default=None, help="held-out share (0.1 subscribers, else 0.2)")
    p.add_argument("--validation", type=float, default=None, help="inner validation share, as --holdout")
    p.add_argument("--reg-params", default=None, help="comma-separated regParam grid")
    p.add_argument("--elastic-nets", default="0,0.5,1", help="comma-separated mixing grid")
    p.add_argument("--label", default=None, help="label column (NoOfReps, price)")
    p.add_argument("--measures", default=None, help="comma-separated numeric features of the gym workflows")
    p.add_argument("--numeric", default=None, help="comma-separated numeric feature (or screened) columns")
    p.add_argument("--categorical", default=None, help="comma-separated category columns")
    p.add_argument("--kept", default=None, help="comma-separated columns kept for all-pairs screening")
    p.add_argument("--ks", default="2,3,4,5,6,7,8")
    p.add_argument("--target", default="price")
    p.add_argument("--k", type=int, default=5)
    p.add_argument("--user-col", default="userId")
    p.add_argument("--item-col", default="courseId")
    p.add_argument("--share-col", default="proportionWatched")
    p.add_argument("--factor", type=float, default=100.0, help="rating = share x factor")
    p.add_argument("--rank", type=int, default=10)
    p.add_argument("--iterations", type=int, default=10)
    p.add_argument("--als-reg", type=float, default=0.1)
    p.add_argument("--user-blocks", type=int, default=10, help="blocks that ALS deals users to; raise with their number")
    p.add_argument("--max-depth", type=int, default=3, help="depth of the trial trees")
    p.add_argument("--trees", type=int, default=20, help="trees in the trial forest")
    p.add_argument("--keep-cancelled", action="store_true", help="train on cancelled subscribers too")
    p.add_argument(
        "--selection", default="accuracy", choices=["accuracy", "r2"], help="score that picks the inactivity penalty"
    )
    p.add_argument("--table", default="subscriber_views", help="declared schema used by ingest-csv")
    p.add_argument("--checkpoint", default=None, help="durable progress folder for ingest-csv")
    p.add_argument("--model", default=None, help="model folder that inactivity-train wrote, for inactivity-score")
    p.add_argument("--spark-ui", action="store_true", help="start Spark's web UI when creating the session")
    return p


def main(argv: list[str] | None = None) -> None:
    """Parse ``argv``, run the workflow and write its tables."""
    args = parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"fitspark-{args.workflow}")
    if not args.spark_ui:
        # A batch run needs no web UI; it only applies when this creates the session.
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    _write(run(spark, args), args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
