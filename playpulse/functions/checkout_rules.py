"""Predicates that decide whether a checkout row is a real, successful player purchase.

Each rule is a Column built from native array and string functions, so it runs
in generated code and keeps SQL's three-valued logic: a header list that is
NULL, or a `producer_env` element whose value is NULL, yields NULL, and a
WHERE clause drops NULL rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request states that mean the payment went through. Matched exactly: case and
# surrounding spaces matter.
ACCEPTED_STATES = ("SUCCESS", "succeeded")

# Header that marks a purchase made by a player (key and value matched exactly).
PLAYER_HEADER_KEY = "producer_type"
PLAYER_HEADER_VALUE = "Player"

# Header naming the producing environment, and the lower-cased values that mark
# a non-production purchase.
ENV_HEADER_KEY = "producer_env"
BLOCKED_ENVIRONMENTS = ("dev", "staging", "test")

# Lower-cased payment providers used for testing (not trimmed: 'test ' passes).
BLOCKED_PROVIDERS = ("dev", "test", "staging")


def accepted_state(states: tuple[str, ...] = ACCEPTED_STATES) -> Column:
    return F.col("request_state").isin(*states)


def has_player_header(
    key: str = PLAYER_HEADER_KEY, value: str = PLAYER_HEADER_VALUE
) -> Column:
    return F.exists("headers", lambda h: (h["key"] == F.lit(key)) & (h["value"] == F.lit(value)))


def has_blocked_environment(
    key: str = ENV_HEADER_KEY, blocked: tuple[str, ...] = BLOCKED_ENVIRONMENTS
) -> Column:
    return F.exists("headers", lambda h: (h["key"] == F.lit(key)) & F.lower(h["value"]).isin(*blocked))


def allowed_provider(blocked: tuple[str, ...] = BLOCKED_PROVIDERS) -> Column:
    return F.col("provider").isNull() | ~F.lower(F.col("provider")).isin(*blocked)


def passes_checkout_rules(
    states: tuple[str, ...] = ACCEPTED_STATES,
    blocked_environments: tuple[str, ...] = BLOCKED_ENVIRONMENTS,
    blocked_providers: tuple[str, ...] = BLOCKED_PROVIDERS,
) -> Column:
    """State, header and provider rules together, as one WHERE condition."""
    return (
        accepted_state(states)
        & has_player_header()
        & ~has_blocked_environment(blocked=blocked_environments)
        & allowed_provider(blocked_providers)
    )
