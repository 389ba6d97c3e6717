"""Tree ensembles from lockstep training, convertible to standard MLlib models for JVM scoring, saving and loading.

MLlib keeps several objects per node in a single process, so very large ensembles are packed into flat arrays instead.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.regression import GBTRegressionModel
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tidecast.session import new_scratch_dir
from tidecast.sources.filesystem import Folder

LEAF = -1
# The root has id 1, and the children of node k have ids 2k and 2k + 1. ``value`` is the prediction for a leaf and the
# split threshold for an internal node. Rows at or below the threshold go left.
NODE_DTYPE = np.dtype(
    [("tree", "i4"), ("id", "i4"), ("feature", "i4"), ("value", "f8"), ("gain", "f4")]
)


def _to_parquet_bytes(columns: dict) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), sink)
    return sink.getvalue().to_pybytes()


def _sum_tree_predictions(nodes: dict[str, np.ndarray], x: np.ndarray) -> np.ndarray:
    features = nodes["feature"]
    values = nodes["value"]
    left_children = nodes["left"]
    row_offsets = np.arange(0, x.size, x.shape[1])
    sums = np.zeros(len(x))
    for root in np.flatnonzero(nodes["is_root"]):
        current = np.full(len(x), root)
        while (is_internal := (split_features := features.take(current)) != LEAF).any():
            current = left_children.take(current) + (
                is_internal
                & (x.take(row_offsets + split_features) > values.take(current))
            )
        sums += values.take(current)
    return sums


class _PackedTreesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        Folder(self.sparkSession, path).publish(
            "nodes.parquet", _to_parquet_bytes(self.instance.nodes)
        )


class _PackedTreesReader(DefaultParamsReader):
    def load(self, path: str) -> PackedTrees:
        model = super().load(path)
        table = pq.read_table(
            pa.BufferReader(Folder(self.sparkSession, path).read("nodes.parquet"))
        )
        model.nodes = {name: table[name].to_numpy() for name in table.column_names}
        return model


class PackedTrees(Model, HasFeaturesCol, HasPredictionCol, MLReadable, MLWritable):
    """A pipeline stage that sums the predictions of trees stored in flat arrays.

    A node's right child is stored directly after its ``left`` child. A leaf's ``left`` points to the leaf itself.
    """

    def __init__(
        self, nodes: dict[str, np.ndarray] | None = None, featuresCol: str = "features"
    ):
        super().__init__()
        self.nodes, self._sent = nodes, {}
        self._set(featuresCol=featuresCol)

    def setPredictionCol(self, name: str) -> PackedTrees:
        return self._set(predictionCol=name)

    def write(self) -> _PackedTreesWriter:
        return _PackedTreesWriter(self)

    @classmethod
    def read(cls) -> _PackedTreesReader:
        return _PackedTreesReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        sc = dataset.sparkSession.sparkContext
        # Broadcast once per application, because each broadcast keeps another copy of the nodes in driver memory.
        if sc.applicationId not in self._sent:
            self._sent = {sc.applicationId: sc.broadcast(self.nodes)}
        broadcast_nodes = self._sent[sc.applicationId]

        @arrow_udf("double")
        def predict_udf(vectors: pa.Array) -> pa.Array:
            return pa.array(
                _sum_tree_predictions(
                    broadcast_nodes.value,
                    vectors.flatten().to_numpy().reshape(len(vectors), -1),
                )
            )

        return dataset.withColumn(
            self.getPredictionCol(), predict_udf(vector_to_array(self.getFeaturesCol()))
        )


class TreeEnsemble(Model):
    """An intercept plus a sum of trees. ``held_out_rmse`` is ``None`` if no rows were held out."""

    def __init__(
        self,
        nodes: np.ndarray,
        intercept: float,
        n_features: int,
        features_col: str,
        held_out_rmse: float | None,
    ):
        super().__init__()
        self.nodes = nodes
        self.intercept = intercept
        self.held_out_rmse = held_out_rmse
        self._width = n_features
        self._features_col = features_col

    def importances(self) -> np.ndarray:
        """Return each feature's share of the total split gain, or all zeros if there are no splits."""
        splits = self.nodes[self.nodes["feature"] != LEAF]
        totals = np.bincount(splits["feature"], splits["gain"], self._width)
        return totals / (totals.sum() or 1)

    def packed(self) -> PackedTrees:
        """Pack the model into 17 bytes per node. The intercept is added to the first tree's leaves."""
        nodes = self.nodes[np.lexsort((self.nodes["id"], self.nodes["tree"]))]
        keys = (nodes["tree"].astype(np.int64) << 33) + nodes["id"]
        is_leaf = nodes["feature"] == LEAF
        columns = {
            "is_root": nodes["id"] == 1,
            "feature": nodes["feature"].copy(),
            "value": nodes["value"] + (is_leaf & (nodes["tree"] == 0)) * self.intercept,
            "left": keys.searchsorted(keys + ~is_leaf * nodes["id"]).astype(np.int32),
        }
        return PackedTrees(columns, self._features_col)

    def to_mllib(self, spark: SparkSession) -> GBTRegressionModel:
        """Convert to an MLlib model by writing and loading its on-disk format, as no constructor accepts trees."""

        def build_metadata(class_name: str, uid: str, **extra_fields) -> str:
            header = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": uid,
                "timestamp": 0,
            }
            params = {
                "paramMap": {"featuresCol": self._features_col, "impurity": "variance"},
                "defaultParamMap": {},
            }
            return json.dumps(
                header | params | {"sparkVersion": spark.version} | extra_fields
            )

        tree_ids = np.unique(self.nodes["tree"])
        tree_metadata = [
            build_metadata("DecisionTreeRegressionModel", f"{self.uid}_{tree_id}")
            for tree_id in tree_ids
        ]
        tree_columns = {
            "treeID": tree_ids,
            "metadata": tree_metadata,
            "weights": np.ones(len(tree_metadata)),
        }
        model_metadata = build_metadata(
            "GBTRegressionModel",
            self.uid,
            numFeatures=self._width,
            numTrees=len(tree_metadata),
        )
        folder = Folder(spark, new_scratch_dir(spark))
        folder.publish("data/nodes.parquet", _to_parquet_bytes(self._node_columns()))
        folder.publish("treesMetadata/trees.parquet", _to_parquet_bytes(tree_columns))
        folder.publish_text("metadata/model.txt", model_metadata)
        return GBTRegressionModel.read().session(spark).load(folder.path)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.to_mllib(dataset.sparkSession).transform(dataset)

    def _node_columns(self) -> dict:
        """Build MLlib's node columns, with 0-based ids per tree and the intercept added to the first tree's leaves."""
        nodes = self.nodes[np.lexsort((self.nodes["id"], self.nodes["tree"]))]
        trees, ids, features, values, gains = (
            nodes[name].copy() for name in NODE_DTYPE.names
        )
        key_offsets = trees.astype(np.int64) << 33
        is_leaf = features == LEAF
        n_nodes = len(nodes)

        def to_mllib_ids(node_ids: np.ndarray) -> np.ndarray:
            return (
                np.searchsorted(key_offsets + ids, key_offsets + node_ids)
                - np.searchsorted(trees, trees)
            ).astype(np.int32)

        def to_list_array(flat: np.ndarray) -> pa.ListArray:
            return pa.ListArray.from_arrays(
                np.arange(0, len(flat) + 1, len(flat) // n_nodes, dtype=np.int32), flat
            )

        def to_struct(**fields) -> pa.StructArray:
            return pa.record_batch(fields).to_struct_array()

        left_ids = to_mllib_ids(2 * ids.astype(np.int64))
        n_categories = np.full(n_nodes, -1, np.int32)
        node_data = to_struct(
            id=to_mllib_ids(ids),
            prediction=is_leaf * (values + (trees == 0) * self.intercept),
            impurity=np.zeros(n_nodes),
            impurityStats=to_list_array(np.tile([1.0, 0.0, 0.0], n_nodes)),
            rawCount=np.ones(n_nodes, np.int64),
            gain=gains.astype(float),
            leftChild=np.where(is_leaf, -1, left_ids),
            rightChild=np.where(is_leaf, -1, left_ids + 1),
            split=to_struct(
                featureIndex=features,
                leftCategoriesOrThreshold=to_list_array(values),
                numCategories=n_categories,
            ),
        )
        return {"treeID": trees, "nodeData": node_data}
