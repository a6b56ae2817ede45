import math

from alphaloom.plans import backtest_jobs, filing_jobs, model_jobs, panel_jobs, portfolio_jobs, research_jobs, stream_jobs

JOB_MODULES = (panel_jobs, model_jobs, portfolio_jobs, filing_jobs, backtest_jobs, research_jobs, stream_jobs)


def job(name):
    for module in JOB_MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise KeyError(name)


def norm(value, digits=9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits) + 0.0
    return value


def canon(rows, digits=9):
    """Rows sorted by a rounded key; values stay unrounded for tolerant comparison."""
    rows = [tuple(r) for r in rows]
    return sorted(rows, key=lambda r: tuple((v is None, str(norm(v, digits))) for v in r))


def close_rows(a, b, rel=1e-7, abs_tol=1e-9):
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) and isinstance(vb, float):
                assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert va == vb, (ra, rb)
