"""Structured Streaming: statement pages and investment changes as streams."""

from ledgerspark.streaming.investments import resolve_investment_stream
from ledgerspark.streaming.statements import (
    daily_flows_from_store,
    monthly_cashflow_from_store,
    start_statement_stream,
)

__all__ = [
    "daily_flows_from_store",
    "monthly_cashflow_from_store",
    "resolve_investment_stream",
    "start_statement_stream",
]
