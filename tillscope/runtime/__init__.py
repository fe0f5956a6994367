"""Runtime utilities used by every layer: session setup, shared storage and skew-safe shuffles."""
