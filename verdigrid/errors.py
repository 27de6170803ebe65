"""Exceptions that callers can catch and handle."""


class ConfigError(ValueError):
    """A setting, step or source is unknown or out of range."""


class NoWeatherError(ValueError):
    """No weather data exists for the requested area in any month of the requested period."""


class ModelNotFoundError(LookupError):
    """The directory contains no saved model."""


class IncompleteModelError(ModelNotFoundError):
    """The saved model is incomplete and must be retrained."""
