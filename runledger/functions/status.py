"""The step sensor's poll rule as a JVM-side column expression.

A status poll is one check of a cluster step. The sensor's default rule, first
match wins:

1. the status call raised a client error (null counts as no error) -> succeeded
2. the HTTP status is not 200, or null                            -> waiting
3. state in WAITING_STATES                                          -> waiting
4. state in FAILED_STATES                                           -> failed
5. any other state, null and unknown values included               -> succeeded

The strict rule lets only COMPLETED succeed; client errors, bad HTTP statuses
and unknown or null states wait. States compare exactly (case and spaces
matter), so ``completed`` or `` FAILED`` are unknown states.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# States the sensor keeps waiting on.
WAITING_STATES = ("PENDING", "RUNNING", "CONTINUE", "CANCEL_PENDING")
# States the sensor reports as a failed step.
FAILED_STATES = ("CANCELLED", "FAILED", "INTERRUPTED")
# The state the strict rule accepts as success.
SUCCESS_STATE = "COMPLETED"
# Every state the step API documents.
KNOWN_STATES = WAITING_STATES + (SUCCESS_STATE,) + FAILED_STATES

WAITING, FAILED, SUCCEEDED = "waiting", "failed", "succeeded"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def client_failed(client_error="client_error") -> Column:
    return F.coalesce(_col(client_error), F.lit(False))


def bad_http(http_status="http_status") -> Column:
    """True when the HTTP status is anything but 200, null included."""
    return F.coalesce(_col(http_status) != F.lit(200), F.lit(True))


def poll_verdict(client_error="client_error", http_status="http_status", state="state",
                 strict: bool = False) -> Column:
    """Verdict of one poll: ``waiting``, ``failed`` or ``succeeded``."""
    st = _col(state)
    ce = client_failed(client_error)
    bad = bad_http(http_status)
    if strict:
        return (F.when(ce, F.lit(WAITING))
                .when(bad, F.lit(WAITING))
                .when(st.isin(*FAILED_STATES), F.lit(FAILED))
                .when(st == F.lit(SUCCESS_STATE), F.lit(SUCCEEDED))
                .otherwise(F.lit(WAITING)))
    return (F.when(ce, F.lit(SUCCEEDED))
            .when(bad, F.lit(WAITING))
            .when(st.isin(*WAITING_STATES), F.lit(WAITING))
            .when(st.isin(*FAILED_STATES), F.lit(FAILED))
            .otherwise(F.lit(SUCCEEDED)))


def is_bad_poll(client_error="client_error", http_status="http_status") -> Column:
    """A poll whose status call failed: client error, or HTTP status not 200 or null."""
    return client_failed(client_error) | bad_http(http_status)
