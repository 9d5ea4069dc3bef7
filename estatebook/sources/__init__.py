"""Sources and sinks: raw tables, published outputs, directory trees and scratch space."""
