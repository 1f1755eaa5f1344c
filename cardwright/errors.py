"""The errors that this library raises on purpose."""


class CardwrightError(Exception):
    """Base class of the errors below."""


class ConfigurationError(CardwrightError):
    """The session or the warehouse lacks something that the job needs."""


class SchemaMismatch(CardwrightError):
    """A file lacks a declared column or holds it under another type."""


class ConstraintViolation(CardwrightError):
    """Rows break a declared rule, and the caller asked for a failure instead of a quarantine."""


class ConcurrentPublish(CardwrightError):
    """Another writer published first. Nothing of this batch is visible, so it can be run again."""
