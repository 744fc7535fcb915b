"""Data sources and sinks: inputs, exports, scratch space and warehouse tables."""
