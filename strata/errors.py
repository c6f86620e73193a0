"""Exceptions raised explicitly by the jobs. None of them are retryable."""


class LakeError(Exception):
    """Base class of every error raised by this package."""


class MissingInput(LakeError):
    """A required parameter, folder, table or version is missing."""


class SchemaMismatchError(LakeError):
    """The data does not match the target's columns, types or partitioning."""


class WriteConflictError(LakeError):
    """The operation conflicts with a concurrent writer."""


def require_parameters(**parameters: object) -> None:
    """Raise ``MissingInput`` listing any parameters that are ``None`` or empty."""
    missing = [name for name, value in parameters.items() if not value]
    if missing:
        raise MissingInput(f"missing required parameter: {', '.join(missing)}")
