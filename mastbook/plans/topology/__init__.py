"""Network topology: relationships between objects, stations and sites."""
