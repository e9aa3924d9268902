"""Pure Python reference implementation of request body validation, used to verify the Spark expressions."""

import json


def _reject_duplicate_keys(pairs):
    if len({key for key, _ in pairs}) < len(pairs):
        raise ValueError("a name occurs twice")
    return dict(pairs)


def _reject_json_constant(constant):
    raise ValueError(constant)


def validate_body(body: str | None, fields, optional=()) -> tuple[list[str], dict]:
    """Return a JSON body's validation errors and, if it is valid, its field values as strings."""
    try:
        parsed = json.loads(
            body,
            object_pairs_hook=_reject_duplicate_keys,
            parse_constant=_reject_json_constant,
        )
    except (TypeError, ValueError):
        parsed = None
    if not isinstance(parsed, dict):
        return ["body:malformed"], {}
    errors = []
    for field in fields:
        if field not in parsed:
            errors += [] if field in optional else [f"{field}:missing"]
        elif parsed[field] is None:
            errors.append(f"{field}:null")
        elif isinstance(parsed[field], dict | list):
            errors.append(f"{field}:type")
    string_values = {
        key: value if isinstance(value, str) else json.dumps(value)
        for key, value in parsed.items()
    }
    return errors, (
        {} if errors else {field: string_values.get(field) for field in fields}
    )
