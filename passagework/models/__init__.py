"""The replaceable parts that run inside tasks: embedders, generators and splitters."""
