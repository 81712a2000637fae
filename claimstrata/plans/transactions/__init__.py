"""Bronze-to-gold transaction mappings and previews of the stored layers."""
