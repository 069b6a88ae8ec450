"""Column expressions: business rules, safe arithmetic and time handling. All of them run in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Return ``candidate``, appending underscores until it collides with no column in ``dfs``, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate
