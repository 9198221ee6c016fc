import numpy as np
import pytest
from tests.conftest import sf_dir


def test_constrained_autoencoder_rows_keep_every_rule(spark):
    from equitab.functions.rules import all_hold
    from equitab.operators import catalog as C
    from equitab.operators import search as SR
    ds = C.load_dataset(spark, sf_dir("0.001"), "CARDIO")
    columns = ds.features + ["target"]
    fit = SR.GeneratorFit(spark, ds, ds.df, "CONST_TVAE", columns, {"model__epochs": 10}, seed=3)
    rows = fit.draw(300, 11, "tests/const_tvae")
    assert rows.columns == ["synth_id"] + columns
    assert rows.count() == 300
    assert rows.filter(~all_hold([r for _, r in ds.rules], fit.types)).count() == 0
    assert sorted(r.synth_id for r in rows.select("synth_id").collect()) == list(range(300))
