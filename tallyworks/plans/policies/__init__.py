"""Policy compliance for compute cluster configurations."""
