"""One pipeline at a time: a generator fitted on training rows, an encoder, and a classifier that learns from what it draws."""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.functions.rules import all_hold, dtypes_of
from equitab.operators import catalog as C
from equitab.operators import copula as CP
from equitab.operators import features as FE
from equitab.operators import models as M
from equitab.operators import vae as VA
from equitab.sources import store


@dataclass(frozen=True)
class Candidate:
    generator: str                      # NONE, GC, CONST_GC, TVAE or CONST_TVAE
    classifier: str                     # CONSTANT, LR, DT or RF
    gen_params: dict = field(default_factory=dict, hash=False, compare=False)
    clf_params: dict = field(default_factory=dict, hash=False, compare=False)

    @property
    def est_name(self) -> str:
        return f"{self.generator}|PREP|{self.classifier}"

    @property
    def params_json(self) -> str:
        gen = self.generator.removeprefix("CONST_")
        items = {f"{gen}__{k}": v for k, v in self.gen_params.items()}
        items.update({f"{self.classifier}__{k}": v for k, v in self.clf_params.items()})
        return json.dumps(items)


GENERATORS = {"NONE": [{}], "GC": [{"model__default_distribution": "norm"}],
              "CONST_GC": [{"model__default_distribution": "norm"}]}


def candidates(generators: dict, classifiers: dict) -> list[Candidate]:
    """Every generator setting with every classifier setting."""
    return [Candidate(g, c, gp, cp) for g, gps in generators.items() for gp in gps
            for c, cps in classifiers.items() for cp in cps]


@dataclass
class Encoder:
    """z-scores for numerical columns, training-category indicators for categorical ones."""
    scaler: FE.Scaler
    onehot: object
    numerical: list[str]
    categorical: list[str]

    @property
    def features(self) -> list[str]:
        return [f"_z_{c}" for c in self.numerical] + [f"_oh_{c}" for c in self.categorical]

    def transform(self, df: DataFrame) -> DataFrame:
        out = df.withColumns({f"_z_{c}": F.coalesce(self.scaler.column(c), F.lit(0.0)) for c in self.numerical})
        out = out.withColumns({f"_s_{c}": F.col(f"`{c}`").cast("string") for c in self.categorical})
        return self.onehot.transform(out) if self.onehot else out


def fit_encoder(train: DataFrame, numerical: list[str], categorical: list[str]) -> Encoder:
    scaler = FE.fit_scaler(train, numerical)
    onehot = None
    if categorical:
        stages = [StringIndexer(inputCols=[f"_s_{c}" for c in categorical], outputCols=[f"_i_{c}" for c in categorical],
                                handleInvalid="keep", stringOrderType="alphabetAsc"),
                  OneHotEncoder(inputCols=[f"_i_{c}" for c in categorical], outputCols=[f"_oh_{c}" for c in categorical],
                                dropLast=True, handleInvalid="keep")]
        prepared = train.withColumns({f"_s_{c}": F.col(f"`{c}`").cast("string") for c in categorical})
        onehot = Pipeline(stages=stages).fit(prepared)
    return Encoder(scaler, onehot, numerical, categorical)


def fit_classifier(cand: Candidate, train: DataFrame, features: list[str], seed: int) -> M.Scorer:
    p = cand.clf_params
    if cand.classifier == "CONSTANT":
        return M.fit_constant(train)
    if cand.classifier == "LR":
        return M.fit_logistic(train, features, p["penalty"], p["C"])
    if cand.classifier == "DT":
        return M.fit_tree(train, features, p["criterion"], p["max_depth"], seed=seed)
    if cand.classifier == "RF":
        return M.fit_forest(train, features, p["n_estimators"], p["criterion"], p["max_depth"], seed=seed)
    raise ValueError(f"unknown classifier {cand.classifier!r}")


class GeneratorFit:
    """A generator fitted on one training fold: draws rows of the fold's schema on demand."""

    def __init__(self, spark: SparkSession, ds: C.Dataset, train: DataFrame, kind: str, columns: list[str],
                 params: dict | None = None, seed: int = 42):
        self.spark, self.kind, self.columns = spark, kind, columns
        self.rules = [r for _, r in ds.rules]
        numerical = [c for c in columns if ds.role(c) == "numerical"]
        categorical = [c for c in columns if c not in numerical]
        real = train.select(*columns)
        self.types = dtypes_of(real)
        if kind.startswith("CONST_"):
            real = real.filter(all_hold(self.rules, self.types))
        self.model = self.vae = None
        if kind in ("GC", "CONST_GC"):
            self.model = CP.fit_copula(real, numerical, categorical)
        elif kind in ("TVAE", "CONST_TVAE"):
            epochs = (params or {}).get("model__epochs", 2000)
            self.vae = VA.fit_vae(spark, real, numerical, categorical, epochs, seed)

    def _candidates(self, n: int, seed: int, start: int = 0) -> DataFrame:
        if self.vae is not None:
            return VA.sample(self.spark, self.vae, n, seed, self.types, start=start, order=self.columns)
        return CP.sample(self.spark, self.model, n, seed, start=start, order=self.columns)

    def draw(self, n: int, seed: int, name: str) -> DataFrame | None:
        if self.model is None and self.vae is None:
            return None
        if self.kind.startswith("CONST_"):
            valid = all_hold(self.rules, self.types)
            return CP.sample_valid(self.spark, self.model, n, valid, seed, order=self.columns,
                                   publish=lambda df, tag: store.publish_and_read(df, f"{name}/{tag}"),
                                   draw=lambda want, start: self._candidates(want, seed, start))
        return store.publish_and_read(self._candidates(n, seed), name)
