"""Exception types that callers are expected to handle separately."""


class SchemaError(ValueError):
    """A required column is missing, or column types conflict with the target table."""


class LandingError(RuntimeError):
    """Source shards cannot be ingested as is, or bronze does not exactly match their rows."""


class ConcurrentWriteError(RuntimeError):
    """Another writer modified the table during a rewrite. Nothing was committed."""


class BreachError(RuntimeError):
    """The data was read correctly but failed a check that blocks publishing. Not retryable."""


class DriftError(BreachError):
    """A corpus metric is below its minimum threshold."""

    def __init__(self, metric: str, observed: float, minimum: float):
        super().__init__(f"{metric} is {observed:.2f}, below its floor of {minimum}")
        self.metric = metric
        self.observed = observed
        self.minimum = minimum


class PoisoningError(BreachError):
    """The text in a batch shows signs of data poisoning."""

    def __init__(self, shards: int, example: str | None):
        location = (
            f"in {shards} shard(s), such as {example!r}"
            if shards
            else "spread over its shards"
        )
        super().__init__(f"the delivery holds suspect content {location}")
        self.shards = shards
        self.example = example
