from tests.support.fixtures import (
    any_tables,
    empty_tables,
    filled_tables,
    odd_tables,
    spark,
)

__all__ = ["any_tables", "empty_tables", "filled_tables", "odd_tables", "spark"]
