"""Input sources. Live and recorded sources share the same schemas."""
