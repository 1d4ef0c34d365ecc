"""Column expressions used inside the jobs: word rules (``text``), vote
parsing (``votes``), lenient JSON transaction fields (``transactions``) and
the message wire format (``wire``). All run in the JVM."""
