"""Order-dependent operations that never process an entire stream or hot key in a single task."""
