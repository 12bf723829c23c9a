"""Model training, scoring and error metrics with MLlib.

The forest sees the six catalog features in a fixed order through a
``VectorAssembler`` stage, so a saved ``PipelineModel`` carries its own
feature recipe.  Splits hash the catalog id with a seed, so they depend on
nothing but the id and the seed — not on partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import UnsupportedOperationException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunecast.schemas import FEATURES, LABEL

SPLIT_BUCKETS = 10000


def labelled(catalog: DataFrame, label: str = LABEL) -> DataFrame:
    """Catalog rows that carry a label: the forest's training population."""
    return catalog.where(F.col(label).isNotNull())


def split_flag(id_col: str = "catalog_id", seed: int = 42, test_share: float = 0.1):
    """True for test rows: a seeded hash of the id below the test share."""
    bucket = F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(int(round(test_share * SPLIT_BUCKETS)))


def train_test_split(catalog: DataFrame, seed: int = 42, test_share: float = 0.1) -> DataFrame:
    """(catalog_id, is_test) for every labelled row."""
    return labelled(catalog).select("catalog_id",
                                    split_flag("catalog_id", seed, test_share).alias("is_test"))


def assemble_features(catalog: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(catalog_id, label, features as array<double>) for labelled rows."""
    return labelled(catalog).select(
        "catalog_id", F.col(LABEL).alias("label"),
        F.array(*[F.col(c).cast("double") for c in features]).alias("features"))


def forest_pipeline(features: Sequence[str] = FEATURES, num_trees: int = 110, depth: int = 13,
                    seed: int = 42, label: str = LABEL, **params) -> Pipeline:
    """Assembler + regression forest (variance impurity, 'auto' feature subsets)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features",
                                handleInvalid="keep")
    # Deep trees split many nodes per level: caching node ids on the executors
    # and a larger node-group budget cut the number of passes over the data.
    params = {"cacheNodeIds": True, "maxMemoryInMB": 1024, "checkpointInterval": 10,
              "minInstancesPerNode": LEAF_ROWS, **params}
    forest = RandomForestRegressor(featuresCol="features", labelCol=label,
                                   predictionCol="prediction", numTrees=num_trees,
                                   maxDepth=depth, impurity="variance",
                                   featureSubsetStrategy="auto", seed=seed, **params)
    return Pipeline(stages=[assembler, forest])


#: Least training rows in a leaf, for every forest.  Rare extreme sales figures
#: would otherwise fill leaves of their own and spoil the forecasts around them.
LEAF_ROWS = 50


#: Most bytes of training rows in one partition while a forest is fitted.
PART_BYTES = 400_000_000


def spread_rows(rows: DataFrame, num_trees: int, part_bytes: int = PART_BYTES) -> DataFrame:
    """``rows`` in enough partitions for fitting ``num_trees`` trees.

    The fit keeps two integers for each row and tree, many times what the row takes
    in its file, so partitions sized by file bytes would be too large.
    """
    parts = math.ceil(rows.count() * (8 * num_trees + 200) / part_bytes)
    return rows.repartition(parts) if parts > rows.rdd.getNumPartitions() else rows


def fit_forest(train: DataFrame, features: Sequence[str] = FEATURES, num_trees: int = 110,
               depth: int = 13, seed: int = 42, **params) -> PipelineModel:
    rows = spread_rows(train.select(*features, LABEL), num_trees)
    return forest_pipeline(features, num_trees, depth, seed, **params).fit(rows)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` with a ``prediction`` column (assembler output dropped)."""
    return model.transform(df).drop("features")


def score_rows(model: PipelineModel, catalog: DataFrame) -> DataFrame:
    """(catalog_id, predicted_downloads): each prediction floored to an integer."""
    return predict(model, catalog).select(
        "catalog_id", F.floor("prediction").cast("int").alias("predicted_downloads"))


def regression_metrics(df: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> dict[str, float | None]:
    """n, mse, rmse, mae, explained variance, its ratio (1 − mse / ev) and r².

    Two small aggregation passes: the label mean first, then the sums around
    it (centred sums keep precision at large scale).
    """
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    both = df.where(y.isNotNull() & p.isNotNull())
    first = both.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("ybar")).first()
    n, ybar = first["n"], first["ybar"]
    if not n:
        return {"n": 0, "mse": None, "rmse": None, "mae": None, "explained_variance": None,
                "variance_ratio": None, "r2": None}
    r = both.agg(F.avg((p - y) * (p - y)).alias("mse"), F.avg(F.abs(p - y)).alias("mae"),
                 F.avg((p - F.lit(ybar)) * (p - F.lit(ybar))).alias("ev"),
                 F.avg((y - F.lit(ybar)) * (y - F.lit(ybar))).alias("var")).first()
    mse, ev, var = r["mse"], r["ev"], r["var"]
    return {"n": n, "mse": mse, "rmse": mse ** 0.5, "mae": r["mae"], "explained_variance": ev,
            "variance_ratio": (1 - mse / ev) if ev else None,
            "r2": (1 - mse / var) if var else None}


def split_metrics(model: PipelineModel, train: DataFrame, test: DataFrame) -> dict:
    """Train and test metrics of one fitted model, prefixed 'train_'/'test_'."""
    out = {}
    for name, part in (("train", train), ("test", test)):
        m = regression_metrics(predict(model, part), LABEL, "prediction")
        out[f"{name}_rows"] = m["n"]
        for key in ("rmse", "mse", "mae", "explained_variance", "variance_ratio", "r2"):
            out[f"{name}_{key}"] = m[key]
    return out


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ------------------------------------------------------------ experiments

TREE_GRID = (100, 150, 200, 250, 300)
DEPTH_GRID = (10, 15, 20, 25)


def folder_bytes(spark, path: str) -> int:
    """Total size in bytes of the files below ``path`` (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def split_parts(catalog: DataFrame, seed: int = 42, test_share: float = 0.1):
    """(train, test) of the labelled catalog by the seeded id hash."""
    rows = labelled(catalog).withColumn("_is_test", split_flag("catalog_id", seed, test_share))
    return (rows.where(~F.col("_is_test")).drop("_is_test"),
            rows.where(F.col("_is_test")).drop("_is_test"))


def sweep_forest(catalog: DataFrame, out_dir: str, trees: Sequence[int] = TREE_GRID,
                 depths: Sequence[int] = DEPTH_GRID, seed: int = 42,
                 features: Sequence[str] = FEATURES, parallelism: int = 8,
                 leaf_rows: int = LEAF_ROWS) -> list[dict]:
    """Fit, save and measure one forest per grid cell on one cached split.

    ``leaf_rows`` is the least number of training rows in a leaf.  On small tables
    a high one ends the trees before the greater depths are reached.

    The split is persisted once and shared by every cell, so the catalog is
    read and split a single time however large the grid.  Up to
    ``parallelism`` cells are fitted at once: each fit is a sequence of small
    Spark jobs, and concurrent jobs keep the cluster busy between them.
    """
    from concurrent.futures import ThreadPoolExecutor

    spark = catalog.sparkSession
    train, test = split_parts(catalog.select("catalog_id", *features, LABEL), seed)
    train, test = train.persist(), test.persist()

    def cell(n: int, depth: int) -> dict:
        model = fit_forest(train, features, n, depth, seed, minInstancesPerNode=leaf_rows)
        path = f"{out_dir}/{n}-{depth}"
        model.write().overwrite().save(path)
        m = split_metrics(model, train, test)
        m.update({"num_trees": n, "depth": depth, "model_path": path,
                  "model_bytes": folder_bytes(spark, path)})
        return m

    grid = [(n, depth) for depth in depths for n in trees]
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            runs = list(pool.map(lambda c: cell(*c), grid))
    finally:
        train.unpersist()
        test.unpersist()
    return runs


def select_model(runs: DataFrame, budget_bytes: int = 50 * 1024 * 1024) -> DataFrame:
    """The run with the lowest test RMSE whose model fits the size budget;
    ties go to fewer trees, then smaller depth.  No row when none fits."""
    fits = runs.where(F.col("model_bytes") <= budget_bytes)
    return fits.orderBy("test_rmse", "num_trees", "depth").limit(1).select(
        "num_trees", "depth", "test_rmse", "model_bytes")


def leaf_values(spark, model_dir: str) -> DataFrame:
    """One row with ``leaf_values``: for each tree of a saved forest the forecasts
    of its leaves, in the order in which the forest numbers them."""
    trees = spark.read.parquet(f"{model_dir}/stages/1_*/data")
    leaves = (trees.where("nodeData.leftChild < 0").groupBy("treeID")
              .agg(F.array_sort(F.collect_list(F.struct("nodeData.id", "nodeData.prediction"))).alias("nodes")))
    return leaves.agg(F.array_sort(F.collect_list(F.struct("treeID", F.col("nodes.prediction").alias("values")))).alias("trees")) \
        .select(F.col("trees.values").alias("leaf_values"))


def error_by_tree_count(rows: DataFrame, features: Sequence[str], model_dir: str,
                        counts: Sequence[int] = (10, 50, 100, 200, 300, 500),
                        seed: int = 42) -> list[dict]:
    """Holdout MSE of one forest as its trees are added, with the library's
    default depth.

    The forest is fitted once, with as many trees as the greatest count.  One
    pass finds each test row's leaf in every tree; the first n leaves' mean is
    the forecast of the first n trees.
    """
    train, test = split_parts(rows.select("catalog_id", *features, LABEL), seed)
    model = fit_forest(train, features, max(counts), 5, seed)
    model.write().overwrite().save(model_dir)
    model.stages[-1].setLeafCol("leaves")
    # One row, whose size follows the forest's and not the data's.
    values = F.broadcast(leaf_values(rows.sparkSession, model_dir))
    by_tree = (model.transform(test).select(LABEL, vector_to_array("leaves").alias("leaves")).crossJoin(values)
               .select(LABEL, F.zip_with("leaf_values", "leaves", lambda tree, leaf: F.get(tree, leaf.cast("int")))
                       .alias("forecasts")))

    def squared_error(n: int):
        total = F.aggregate(F.slice("forecasts", 1, n), F.lit(0.0), lambda x, y: x + y)
        return F.avg(F.pow(total / n - F.col(LABEL), 2)).alias(str(n))

    errors = by_tree.agg(*[squared_error(n) for n in counts]).first()
    return [{"num_trees": n, "test_mse": errors[str(n)]} for n in counts]


def compare_feature_sets(catalog: DataFrame, features: Sequence[str] = FEATURES,
                         num_trees: int = 110, depth: int = 13, seed: int = 42) -> list[dict]:
    """Test RMSE and R² of the full feature set and of each leave-one-out set."""
    train, test = split_parts(catalog.select("catalog_id", *features, LABEL), seed)
    train, test = train.persist(), test.persist()
    out = []
    try:
        for dropped in ["none", *features]:
            kept = [f for f in features if f != dropped]
            model = fit_forest(train, kept, num_trees, depth, seed)
            m = regression_metrics(predict(model, test), LABEL, "prediction")
            out.append({"dropped": dropped, "test_rmse": m["rmse"], "test_r2": m["r2"]})
    finally:
        train.unpersist()
        test.unpersist()
    full = out[0]["test_rmse"]
    for row in out:
        row["delta_rmse"] = (row["test_rmse"] - full) if row["dropped"] != "none" else 0.0
    return out


def linear_baseline(rows: DataFrame, features: Sequence[str], label: str = LABEL):
    """Ordinary least squares with an intercept (normal equations, which Spark
    solves from distributed X'X sums).  Returns (model, coefficient rows)."""
    from pyspark.ml.regression import LinearRegression
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    data = assembler.transform(rows.select(*features, label))
    lr = LinearRegression(featuresCol="features", labelCol=label, solver="normal",
                          regParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(data)
    s = model.summary
    names = list(features) + ["intercept"]
    coefs = list(model.coefficients) + [model.intercept]
    try:
        se, tv, pv = s.coefficientStandardErrors, s.tValues, s.pValues
    except UnsupportedOperationException:  # features that depend on each other
        se = tv = pv = [None] * len(names)
    table = [{"term": n, "coefficient": float(c),
              "std_error": None if e is None else float(e),
              "t_value": None if t is None else float(t),
              "p_value": None if p is None else float(p)}
             for n, c, e, t, p in zip(names, coefs, se, tv, pv)]
    table = [table[-1]] + table[:-1]
    return model, assembler, table
