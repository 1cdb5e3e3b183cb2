"""Reports on energy, power, voltage, entities and prices."""
