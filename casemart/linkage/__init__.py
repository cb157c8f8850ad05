"""Record linkage for grouping clients into families and identifying duplicate registrations."""
