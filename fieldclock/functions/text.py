"""Column expressions for labels and categories."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import instr, substr, substring_index, when


def parse_location(label: Column) -> tuple[Column, Column]:
    """Split a site label such as ``NBU 921-35-A`` into its area ``NBU`` and its block ``921``.

    The area is the text before the first space. The block runs from that space to the next hyphen, and is
    null if the label has no space.
    """
    area = substring_index(label, " ", 1)
    space_pos = instr(label, " ")
    block = when(space_pos > 0, substring_index(substr(label, space_pos + 1), "-", 1))
    return area, block


def bucket_rare(
    category: Column, allowed_categories: Sequence[str], other_label: str
) -> Column:
    """Replace nulls and values outside ``allowed_categories`` with ``other_label``."""
    return when(category.isin(*allowed_categories), category).otherwise(other_label)
