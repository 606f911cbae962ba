"""Subscriber engagement analytics on Spark.

The library cleans the raw exports of a subscription video service, builds
one feature row per subscriber, labels churn risk, segments and scores
users, and answers three families of questions: which users to target,
which content pays off, and which product areas go with churn.

Every operator takes and returns DataFrames and is written with built-in
Spark expressions, so Catalyst can prune, push down and plan it.
"""

from bingewise.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
