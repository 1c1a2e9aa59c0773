"""Output sinks. Each takes the trigger's epoch, so that writes are idempotent on replay."""
