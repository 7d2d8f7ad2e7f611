"""Join an operator's results back to the input documents."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct


def with_results(
    documents: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``results`` on ``doc_id`` and add or replace the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result row as a struct, or null if there is no match. The struct is held
    in a uniquely named temporary column to avoid collisions with the document columns.
    """
    temp_col = f"found_{uuid.uuid4().hex}"
    result_structs = results.select(
        "doc_id", struct(*results.drop("doc_id").columns).alias(temp_col)
    )
    # Use a sort-merge join: results grow with the corpus, and their arrays need far more memory than file sizes suggest.
    return (
        documents.join(result_structs.hint("merge"), "doc_id", "left")
        .withColumns(build_columns(col(temp_col)))
        .drop(temp_col)
    )
