"""SQL quoting helpers for catalog view definitions."""

import hashlib
import re

from pyspark.sql.types import StructType


def identifier(*parts: str) -> str:
    """Build a qualified identifier with each part backtick-quoted."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def unique_name(label: str, unique_key: str) -> str:
    """Build a unique catalog name from the sanitized ``label`` and a hash of ``unique_key``."""
    prefix = re.sub("[^a-z0-9]+", "_", label.lower())
    return f"{prefix}_{hashlib.sha256(unique_key.encode()).hexdigest()[:12]}"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_schema_projection(schema: StructType) -> list[str]:
    """Build SELECT expressions that project and cast a relation to match ``schema``."""
    return [
        f"CAST({identifier(field.name)} AS {field.dataType.simpleString()}) "
        f"AS {identifier(field.name)}"
        for field in schema
    ]


def empty_relation(schema: StructType) -> str:
    """Build a subquery with the given ``schema`` that returns no rows."""
    nulls = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {identifier(f.name)}"
        for f in schema
    )
    return f"(SELECT {', '.join(nulls)} WHERE false)"
