import pytest

from gavel.plans import valuations
from gavel.sources import load_tables
from tests.conftest import data_root


def test_valuation_run_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    tables = load_tables(spark, data_root("sf0.001"))
    run = str(tmp_path / "run")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(valuations, "fit_stack", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            valuations.valuation_run(tables, run)
    # The base models are finished, so they are not trained again.
    monkeypatch.setattr(valuations, "base_predictions", stop)
    rows = sorted(map(tuple, valuations.valuation_run(tables, run).collect()))
    assert rows and all(r[2] <= r[1] <= r[3] for r in rows)
    # A finished run only reads its snapshot.
    monkeypatch.setattr(valuations, "fit_stack", stop)
    assert sorted(map(tuple, valuations.valuation_run(tables, run).collect())) == rows
