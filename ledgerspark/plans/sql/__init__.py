"""Reference SQL (DuckDB dialect) stating what each report returns, over the
tables of a table folder registered as views under their names. The queries
carry the same example parameters as the jobs' defaults; the test suite
compares every job with its statement."""

from importlib import resources


def statement(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
