"""Weekly models that take in new weeks without reading older ones again.

The least-squares fit of a location depends on its weeks only through the sums of products of its regressors
and targets. They are kept as a triangular factor, which has the same sums and loses no precision, beside the
last week's values and the last differences. Adding weeks stacks their rows under the factor and reduces it
again, so a model costs the same to update however long its history is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.functions import weeks
from gridcast.operators.var import FIT_SCHEMA, OK, SINGULAR, TOO_SHORT, design
from gridcast.schema import LOCATION, LOCATION_FIELDS, METRICS
from gridcast.session import ship_package

NUMBERS = T.ArrayType(T.DoubleType())
# ``level`` is the last week's row, ``recent`` the last ``lag`` differences, and ``factor`` the triangle, flattened.
STATE_SCHEMA = T.StructType(
    [
        *LOCATION_FIELDS,
        T.StructField("last_monday", T.DateType()),
        T.StructField("lag", T.IntegerType()),
        T.StructField("n_obs", T.IntegerType()),
        T.StructField("finite", T.BooleanType()),
        T.StructField("level", NUMBERS),
        T.StructField("recent", NUMBERS),
        T.StructField("factor", NUMBERS),
    ]
)


def add_weeks(states: DataFrame | None, weekly: DataFrame, lag: int = 1, metrics=METRICS) -> DataFrame:
    """The states of all locations after the rows of ``weekly``.

    ``states`` is an earlier result, or None to begin. Weeks up to a location's last stored one are left out,
    so adding a week again changes nothing. New locations begin with their first week.
    """
    metrics, k = list(metrics), len(metrics)
    ship_package(weekly.sparkSession)
    rows = weekly.select(weeks.week_start("year", "week").alias("monday"), *LOCATION, *metrics)
    if states is None:
        states = weekly.sparkSession.createDataFrame([], STATE_SCHEMA)

    def add(stored: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        size = 1 + (lag + 1) * k
        if len(stored):
            state = stored.iloc[0].to_dict()
            new = new[new["monday"] > state["last_monday"]]
        else:
            state = {
                **{c: new[c].iloc[0] for c in LOCATION}, "lag": lag, "n_obs": 0, "finite": True,
                "level": np.full(k, np.nan), "recent": np.zeros(0), "factor": np.zeros(size * size),
            }
        if not len(new):
            return stored
        new = new.sort_values("monday")
        levels = np.vstack([state["level"], new[metrics].to_numpy(float)])
        with np.errstate(invalid="ignore"):
            steps = np.diff(levels, axis=0)
        # A week without some value has no difference, nor has the week after it.
        steps = steps[~np.isnan(steps).any(axis=1)]
        finite = bool(state["finite"]) and bool(np.isfinite(steps).all())
        series = np.vstack([np.reshape(state["recent"], (-1, k)), steps])
        factor = np.reshape(state["factor"], (size, size))
        if finite and len(series) > lag:
            factor = np.linalg.qr(np.vstack([factor, np.hstack(design(series, lag, lag))]), mode="r")
        state |= {
            "last_monday": new["monday"].iloc[-1], "n_obs": int(state["n_obs"]) + len(steps), "finite": finite,
            "level": levels[-1], "recent": series[len(series) - min(lag, len(series)) :].ravel(), "factor": factor.ravel(),
        }
        return pd.DataFrame([state])[STATE_SCHEMA.names]

    return states.groupBy(*LOCATION).cogroup(rows.groupBy(*LOCATION)).applyInPandas(add, STATE_SCHEMA)


def solve_models(states: DataFrame, metrics=METRICS) -> DataFrame:
    """The least-squares model of every state, as a fit on all its weeks gives it; failures are status rows."""
    k = len(list(metrics))
    ship_package(states.sparkSession)

    def solve(batches):
        for batch in batches:
            out = []
            for state in batch.to_dict("records"):
                lag, n = state["lag"], state["n_obs"]
                width = 1 + lag * k
                row = {**{c: state[c] for c in (*LOCATION, "n_obs", "lag")}, "intercept": None, "coefs": None}
                factor = np.reshape(state["factor"], (width + k, width + k))
                x, y = factor[:width, :width], factor[:width, width:]
                if n - lag <= k * lag + 1:
                    out.append({**row, "status": TOO_SHORT})
                    continue
                # The factor has the singular values of all regressor rows, so their number sets the tolerance.
                values = np.linalg.svd(x, compute_uv=False) if state["finite"] else np.zeros(1)
                if values[-1] <= values[0] * max(n - lag, width) * np.finfo(float).eps:
                    out.append({**row, "status": SINGULAR})
                    continue
                beta = np.linalg.solve(x, y)
                coefs = np.concatenate([beta[1 + i * k : 1 + (i + 1) * k].T.ravel() for i in range(lag)]) if lag else np.zeros(0)
                out.append({**row, "intercept": beta[0].tolist(), "coefs": coefs.tolist(), "status": OK})
            yield pd.DataFrame(out, columns=FIT_SCHEMA.names)

    return states.where(F.col("n_obs") > 0).mapInPandas(solve, FIT_SCHEMA)
