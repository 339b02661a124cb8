"""Spark ML estimator wrapping the classifier, for use with other ``pyspark.ml`` stages."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from tillcast.model.checkpoint import Checkpoint
from tillcast.model.scoring import Scorer
from tillcast.model.spec import Network
from tillcast.params import Params
from tillcast.plans.dataset import Dataset
from tillcast.plans.train import fit
from tillcast.sources.checkpoints import BEST
from tillcast.sources.model_folder import ModelDirectory, load_checkpoint


class NextMerchantModel(Model):
    """Adds ``prediction``, ``prediction_logp`` and ``label_logp`` columns to examples."""

    def __init__(self, checkpoint: Checkpoint) -> None:
        super().__init__()
        self.checkpoint = checkpoint
        self._scorer = Scorer(checkpoint)

    @classmethod
    def from_saved(
        cls, spark: SparkSession, location: str, name: str = BEST
    ) -> NextMerchantModel:
        return cls(load_checkpoint(spark, location, name))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._scorer.predict(dataset, dataset.columns)


class NextMerchantClassifier(Estimator):
    """Trains on prepared examples, checkpoints to ``model_dir`` and returns the best model."""

    def __init__(
        self,
        model_dir: str,
        n_classes: int,
        settings: Params = Params(),
        network: Network = Network(),
    ) -> None:
        super().__init__()
        self.model_dir = model_dir
        self.n_classes = n_classes
        self.settings, self.network = settings, network

    def _fit(self, dataset: DataFrame) -> NextMerchantModel:
        directory = ModelDirectory(dataset.sparkSession, self.model_dir)
        fit(Dataset(dataset, self.n_classes), directory, self.settings, self.network)
        return NextMerchantModel(directory.checkpoint(BEST))
