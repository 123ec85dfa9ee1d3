"""Generic, skew-resistant DataFrame operators with no audit-specific logic."""
