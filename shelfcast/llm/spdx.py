"""Parse SPDX licence expressions, such as ``(MIT OR Apache-2.0) AND BUSL-1.1``, with Spark column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    concat,
    get,
    greatest,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

TAG = "spdx-license-identifier:"

_ID = r"[a-z0-9]++(?:[.:-][a-z0-9]++)*+\+?"
_OPERAND = rf"[( \t]*+{_ID}(?:[ \t]*+\))*+"
# Commas and slashes are not valid SPDX but appear in practice. Treating them as AND is the conservative choice.
_TAGGED_EXPRESSION = (
    rf"{TAG}[ \t\"']*+({_OPERAND}(?:[ \t]*+(?:(?:and|or|with)\b|[,/]){_OPERAND})*+)"
)
_NO_ALTERNATIVE_RANK = 1 << 20


def extract_expression(line: Column) -> Column:
    """Extract the SPDX expression from a lowercased line, excluding any comment terminator; empty if there is none."""
    return regexp_extract(line, _TAGGED_EXPRESSION, 1)


def tokens_of(expression: Column) -> Column:
    """Tokenize an expression into parentheses, ``or`` operators and licence ids.

    Ids are normalized: ``+`` becomes ``-or-later`` and ``-only`` is removed. ``WITH`` exceptions are dropped
    because they can only make a licence more permissive.
    """
    cleaned = regexp_replace(
        expression, rf"(?<=[\s)])(?:with\s+{_ID}|and(?=[\s(]))|-only\b", " "
    )
    return regexp_extract_all(
        replace(cleaned, lit("+"), lit("-or-later")), lit(rf"[()]|{_ID}"), 0
    )


def license_ids(tokens: Column) -> Column:
    """Return only the tokens that are licence ids."""
    return F.filter(tokens, lambda token: ~token.isin("(", ")", "or"))


def restrictiveness_rank(tokens: Column, rank_fn: Callable[[Column], Column]) -> Column:
    """Compute an expression's effective rank: AND takes the maximum of its operands and OR takes the minimum.

    The stack has one frame per nesting level, holding the rank of the current OR alternative and the minimum rank
    of the previous ones. If the parentheses are unbalanced, fall back to the maximum rank of all licences.
    """
    initial_frame = array(lit(0), lit(_NO_ALTERNATIVE_RANK))

    def apply_token(stack: Column, token: Column) -> Column:
        current_rank = get(stack, 0)
        min_rank = least(get(stack, 0), get(stack, 1))

        def drop_top(count: int) -> Column:
            return F.slice(stack, count + 1, size(stack))

        return (
            when(token == "(", concat(initial_frame, stack))
            .when(
                token == ")",
                concat(array(greatest(min_rank, get(stack, 2))), drop_top(3)),
            )
            .when(token == "or", concat(array(lit(0), min_rank), drop_top(2)))
            .otherwise(
                concat(array(greatest(current_rank, rank_fn(token))), drop_top(1))
            )
        )

    def finalize_rank(stack: Column) -> Column:
        max_rank = array_max(transform(license_ids(tokens), rank_fn))
        return when(size(stack) == 2, array_min(stack)).otherwise(max_rank)

    return aggregate(tokens, initial_frame, apply_token, finalize_rank)
