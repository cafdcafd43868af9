"""Tables updated incrementally with Structured Streaming as warehouse files arrive."""
